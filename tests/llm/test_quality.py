"""The quality classifier on made-up documents: prose against lines full of symbols."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from daymart.llm.quality import CELLS, Machine, score_quality, train_quality, word_features
from daymart.llm.words import find_words

WORDS = "the river town was quiet and old boats lay near a stone bridge under grey clouds".split()


def text(i: int) -> str:
    words = [WORDS[(i * 7 + k * k) % len(WORDS)] for k in range(30)]
    return " ".join(w + "&&&" for w in words) if i % 4 == 0 else " ".join(words) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), 100 + i, "x") for i in range(400)]
    odd = [(400, None, None, "x"), (401, "", 0, "x"), (402, "word " * 200_000, 1_000_000, "x"), (None, "a b", 1, "x"), rows[1]]
    return spark.createDataFrame([*rows, *odd], "id long, text string, size long, score string")


def test_unseen_documents_are_told_apart(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400) if i % 5] + [(None, 1), (900, 0)], "id long, label int")
    scored = score_quality(docs, train_quality(docs, labels, ["size"]), ["size"], id_col="id").collect()
    assert len(scored) == 405 and all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["id"] is not None and r["id"] < 400 and r["id"] % 5 == 0]
    assert all((r["score"] >= 0.5) == (r["id"] % 4 != 0) for r in unseen)
    again = score_quality(docs.repartition(7), train_quality(docs.repartition(5), labels, ["size"]), ["size"], id_col="id").collect()
    assert {r["id"]: round(r["score"], 9) for r in again} == {r["id"]: round(r["score"], 9) for r in scored}


def test_one_label_or_none_gives_its_share(spark, docs):
    one = spark.createDataFrame([(1, 1), (2, 1)], "id long, label int")
    assert train_quality(docs, one) == 1.0 and train_quality(docs, one.limit(0)) == 0.5
    assert {r["score"] for r in score_quality(docs, 0.5, id_col="id").collect()} == {0.5}
    assert score_quality(docs.limit(0), 0.5, id_col="id").count() == 0


def test_linear_time_score_equals_all_pairs():
    rng = np.random.default_rng(2)
    x = word_features(find_words(pa.array(["one two two THREE\n&&& 4", None, "five"])))
    width = x.dense.shape[1]
    machine = Machine(0.3, rng.normal(size=CELLS + width), rng.normal(size=(CELLS + width, 8)), np.zeros(width), np.ones(width))
    odds, _ = machine.predict(x)
    for i, dense in enumerate(machine.scaled(x.dense)):
        at = slice(x.first[i], x.first[i + 1])
        present = [*zip(x.cell[at], x.value[at], strict=True), *zip(range(CELLS, CELLS + width), dense, strict=True)]
        expected = 0.3 + sum(machine.weights[f] * v for f, v in present)
        expected += sum(machine.vectors[f] @ machine.vectors[g] * v * w for (f, v), (g, w) in itertools.combinations(present, 2))
        assert odds[i] == pytest.approx(expected)
