"""Brute-force reference implementations of the exact operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def runs(positions):
    """Return maximal runs of consecutive integers as (start, exclusive end) pairs."""
    grouped = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    ]
    return [(run[0], run[-1] + 1) for run in grouped]


def repeats(texts, min_length):
    """Remove repeated substrings, returning the removed byte spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for data in encoded for window in windows(data, min_length)
    )
    results = []
    for data in encoded:
        start_runs = runs(
            start
            for start, window in enumerate(windows(data, min_length))
            if window_counts[window] > 1
        )
        removed = {
            pos
            for first, stop in start_runs
            for pos in range(first, stop + min_length - 1)
        }
        results.append(
            (
                runs(removed),
                bytes(byte for pos, byte in enumerate(data) if pos not in removed),
            )
        )
    return results


def shingles(text, width=5):
    words = tuple(split_on_whitespace((text or "").translate(_LOWER)))
    return set(windows(words, min(width, len(words)))) if words else set()


def components(ids, edges):
    """Return the minimum non-null id in each node's connected component. Edges are pairs of indices into `ids`."""
    component_by_node = [{n} for n in range(len(ids))]
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            for member in component_by_node[b]:
                component_by_node[member] = component_by_node[a]
    return [
        min((ids[n] for n in members if ids[n] is not None), default=None)
        for members in component_by_node
    ]


def find_near_duplicate_groups(rows, threshold=0.75, width=5):
    """Return (id, shingle count, component id) for each (id, text) row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), components(ids, edges), strict=True))


def contamination(texts, benchmark_items, width=10):
    """Return the word count, contaminated word spans and matching benchmark item ids for each text."""

    def tokenise(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenise(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenise, texts):
        hits = [
            (start, ngram)
            for size in ngram_sizes
            for start, ngram in enumerate(windows(words, size))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {start + n for start, ngram in hits for n in range(len(ngram))}
        results.append(
            (
                len(words),
                runs(hit_positions),
                sorted(
                    {
                        item_id
                        for _, ngram in hits
                        for item_id in item_ids_by_ngram[ngram]
                    }
                    - {None}
                ),
            )
        )
    return results


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_digits(value)) <= 19
        and _passes_luhn_check(_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def find_identifiers(text):
    """Return (kind, start, end) for each valid PII identifier."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def paragraphs(text):
    """Split text into lines, keeping all trailing line breaks with each line."""
    lines = []
    for character in text or "":
        after_newline = lines and lines[-1][1]
        if not lines or (after_newline and character not in "\r\n"):
            lines.append([[], False])
        lines[-1][0].append(character)
        lines[-1][1] |= character == "\n"
    return ["".join(characters) for characters, _ in lines]


def text_merkle_root(text):
    """Compute the Merkle root of a text from its section hashes."""
    paragraph_texts = paragraphs(text)
    section_hashes = []
    leaf_hashes = []
    for paragraph, next_paragraph in zip(paragraph_texts, [*paragraph_texts[1:], "#"]):
        leaf_hashes.append(sha256(paragraph))
        if (
            paragraph.endswith(("\n\n", "\n\r\n"))
            or next_paragraph[0] == "#"
            or leaf_hashes[-1][0] in "01"
        ):
            section_hashes = [*section_hashes, sha256(*leaf_hashes)]
            leaf_hashes = []
    return sha256(*section_hashes)


def row_leaf_hash(*values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) siblings from leaf to root."""
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> len(proof)
            proof.append(
                (nodes[index - 1], None)
                if index % 2
                else (None, nodes[index + 1] if index + 1 < len(nodes) else None)
            )
        nodes = [sha256(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)]
    return nodes[0], proofs


def manifest(rows):
    """Return the Merkle root and an (id, leaf, subroot, proof) tuple per (id, text, lang, source, n_chars) row."""
    entries_by_lang = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        entries_by_lang[lang].append(
            (
                doc_id is not None,
                doc_id or 0,
                row_leaf_hash(doc_id, source, lang, n_chars, text),
                doc_id,
            )
        )
    languages = sorted(
        entries_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    sorted_groups = [sorted(entries_by_lang[lang]) for lang in languages]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf, _ in entries])
        for entries in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return root, [
        (doc_id, leaf, subroot, (*proof, *subroot_proof))
        for entries, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs, strict=True
        )
        for (*_, leaf, doc_id), proof in zip(entries, proofs, strict=True)
    ]


def root_from_proof(node_hash, proof):
    for left, right in proof:
        node_hash = sha256(left or "", node_hash, right or "")
    return node_hash
