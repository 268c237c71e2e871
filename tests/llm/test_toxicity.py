"""Toxicity scores on invented rows. All texts and insults below are made up for these tests."""

import random

import numpy as np
import pytest

from carepulse.llm import toxicity

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, toxic int"
INSULTS = ["zorgwit", "plobnaz", "quimdrek"]


def prose(rng, n):
    return [rng.choice(["kalo", "mite", "ruso", "nelo", "teka", "somi"]) + rng.choice("aeiou")
            for _ in range(n)]


def made_up(n, seed=1):
    """Every fourth document holds one insult with an ending of its own."""
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = prose(rng, rng.randint(5, 200))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice("aeiou")
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = made_up(1200)
    return toxicity.train(spark.createDataFrame(rows, DOCS),
                          spark.createDataFrame([*labels, (None, 1), (3, None), (7, 9)], LABELS))


def test_unseen_documents_are_told_apart(spark, model):
    rows, labels = made_up(400, seed=2)
    rows += [(1000, None, None), (1001, "", None), (1002, "  \n", None), (1003, "a", None),
             (1004, "kaloa " * 50_000 + "zorgwitu", None), (1004, "kaloa", None)]
    found = toxicity.score(spark.createDataFrame(rows, DOCS), model).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    truth = dict(labels)
    wrong = [r for r in found if r.doc_id < 1000 and r.predicted != truth[r.doc_id]]
    assert len(wrong) <= 8
    extra = sorted((r.doc_id, r.predicted) for r in found if r.doc_id >= 1000)
    assert extra == [(1000, 0), (1001, 0), (1002, 0), (1003, 0), (1004, 0), (1004, 1)]


def test_scores_do_not_depend_on_neighbours(model):
    rng = random.Random(3)
    values = [" ".join(prose(rng, rng.randint(0, 40))) for _ in range(200)] + ["", "x", "zorgwita"]
    together = toxicity.passage_differences(values, *model.tables())
    alone = [toxicity.passage_differences([v], *model.tables())[0] for v in values]
    assert np.allclose(together, alone, atol=1e-4)


def test_probabilities_after_a_context_sum_to_one(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choice("abc") for _ in range(toxicity.ORDER)): i for i in range(150)}
    grams = spark.createDataFrame([(g, i % 3, i % 5 + 1) for g, i in counts.items()],
                                  "gram string, toxic long, ordinary long")
    sums = {}
    for row in toxicity._shared_probabilities(grams).collect():
        sums[row.gram[:-1]] = sums.get(row.gram[:-1], 0) + row.p
    letters = {g[-1] for g in counts}
    seen = {}
    for row in toxicity._shared_probabilities(grams).collect():
        seen.setdefault(row.gram[:-1], set()).add(row.gram[-1])
    full = [c for c, found in seen.items() if found == letters]
    assert full and all(abs(sums[c] - 1) < 1e-9 for c in full)


def test_without_labels_or_documents(spark):
    rows, _ = made_up(20)
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    model = toxicity.train(docs, none)
    assert {(r.score, r.predicted) for r in toxicity.score(docs, model).collect()} == {(0.5, 0)}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    found = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    ordinary = found.where("toxic = 0")
    assert ordinary.where("predicted = 1").count() <= 0.02 * ordinary.count()
    mean = {r.toxic: r["avg(score)"] for r in found.groupBy("toxic").avg("score").collect()}
    assert mean[1] > 3 * mean[0]
