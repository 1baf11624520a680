"""The corpus pipeline on made-up documents with missing and repeated IDs, and without labels."""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents() -> tuple[dict[str, tuple], str]:
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice([f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"], 80)) for _ in range(6)]
    return {
        "kept": (1, texts[0]), "copy": (2, texts[0].replace(" ", "\n")), "near copy": (3, texts[0] + " end"),
        "without id": (None, texts[1]), "contaminated without id": (None, "x y " + texts[5]), "copy without id": (None, texts[1]),
        "same id": (4, texts[2]), "same id, other text": (4, texts[3]), "same id, copy": (4, texts[0]), "last": (9, texts[4]),
        "no text": (10, None), "no letters": (11, "12 -- 34"), "nothing": (12, ""),
    }, texts[5]


@pytest.mark.parametrize("lang", ["en", None])
def test_each_row_is_judged_by_itself(spark, scratch, lang):
    docs, leaked = made_up_documents()
    rows = [(i, text, lang, name, 0) for name, (i, text) in docs.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        table_next = stage(spark, table, scratch)
        assert table_next.columns == table.columns
        table_next.write.parquet(f"{scratch}/{i}")
        table = spark.read.parquet(f"{scratch}/{i}")
        left.append({r.source for r in table.collect()})
    assert left[0] == set(docs) - {"no text", "no letters", "nothing"}
    assert len(left[1]) == len(left[0]) - 3 and len(left[1] & {"kept", "copy", "same id, copy"}) == 1
    assert len(left[2]) == len(left[1]) - 1 and len(left[2] & {"kept", "copy", "same id, copy", "near copy"}) == 1
    assert left[2] - left[3] == {"contaminated without id"}
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.select("doc_id").distinct().count() == len(left[3]) == table.count()


def test_empty_tables_stay_empty(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([("q", "some text")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, scratch).count() == 0
