"""Every named query runs over the small and the odd tables with the same columns."""

from __future__ import annotations

import inspect

import pytest

from touchline.plans import queries as Q

NAMES = sorted(
    n
    for n, f in vars(Q).items()
    if inspect.isfunction(f) and f.__module__ == Q.__name__ and not n.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
)


def test_registry_is_large():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_small_and_odd(spark, data_root, name):
    fn = getattr(Q, name)
    schemas = []
    for sub in ["sf0.001", "odd"]:
        df = fn(spark, f"{data_root}/{sub}")
        df.collect()
        schemas.append([(f.name, f.dataType.simpleString()) for f in df.schema.fields])
    assert schemas[0] == schemas[1]
