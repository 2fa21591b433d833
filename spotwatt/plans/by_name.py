"""Mapping of query names to query functions, used by the CLI."""

import inspect

from spotwatt.plans import (
    evaluation,
    extracts,
    feature_table,
    features,
    forecasts,
    ingest,
    registry,
    runs,
    streams,
    training,
    weather,
)

_DATA_MODULES = (ingest, extracts, weather, features, feature_table)
_MODEL_MODULES = (forecasts, training, evaluation, runs, registry, streams)

QUERIES = {
    name: query
    for module in _DATA_MODULES + _MODEL_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
