"""DuckDB SQL equivalents of two of the queries. They read the same tables and assume unique document IDs."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
with items as (select item_id, {_ALPHANUMERIC_WORDS} as words, least(len(words), 10) as n from benchmark),
windows as (
    select item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) as gram
    from items where n > 0
),
docs as (select doc_id, {_ALPHANUMERIC_WORDS} as words from documents),
probes as (
    select doc_id, n, unnest(range(1, len(words) - n + 2)) as start,
        unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) as gram
    from docs join (select distinct n from windows) on n <= len(words)
),
hit_words as (
    select doc_id, item_id, unnest(range(start, start + n)) as place from probes join windows using (n, gram)
),
hits as (
    select doc_id, count(distinct place) as n_hit, list_sort(list_distinct(list(item_id::varchar))) as ids
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(ids), 0) as n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, n_hit is not null as contaminated
from docs left join hits using (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive docs as (select doc_id, {_WHITESPACE_TOKENS} as words, least(len(words), 5) as n from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) as shingle
    from docs where n > 0
),
sized as (select *, count(*) over (partition by doc_id) as size from shingles),
links as materialized (
    select a.doc_id, b.doc_id as other from sized a join sized b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size having 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached as (
    select doc_id, doc_id as origin from docs
    union select other, origin from reached join links using (doc_id)
)
select doc_id, coalesce(any_value(size), 0) as n_shingles, min(origin) as component_id
from reached left join (select distinct doc_id, size from sized) using (doc_id) group by doc_id
"""
