import numpy as np
import pytest

from reelhouse.llm import quality_ranking, toxicity


def test_ranking_orders_and_cuts():
    rng = np.random.default_rng(2)
    counts = rng.integers(50, 100, (500, 10)).astype(float)
    good = counts[:, 2] < 85
    model = quality_ranking.fit_ranking(quality_ranking.features(counts[:400]), good[:400], pairs=5000)
    score = model.score(quality_ranking.features(counts[400:]))
    assert ((score >= quality_ranking.CUT) == good[400:]).mean() > 0.9
    assert ((score >= 0) & (score <= 1)).all()


def test_every_labelled_document_counts(spark, monkeypatch):
    # Made-up texts: shouting ones are poor. In several blocks the fit is as good as in one.
    monkeypatch.setattr(quality_ranking, "BLOCK_ROWS", 100)
    rows = [(i, " ".join(("LOUD" if i % 4 == 0 and k % 2 else "calm") + str((i * k) % 37) for k in range(30 + i % 7)), int(i % 4 != 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen, fit = [], quality_ranking.fit_blocks
    monkeypatch.setattr(quality_ranking, "fit_blocks", lambda summed, width: seen.append(
        summed(lambda x, good: np.array([len(x), good.sum(), 1]))) or fit(summed, width))
    model = quality_ranking.learn_ranking(docs, docs.select("doc_id", "quality"))
    assert seen[0].tolist() == [600, 450, 4]
    scored = quality_ranking.score_quality(docs, model).collect()
    assert all((r.score >= quality_ranking.CUT) == bool(r.quality) for r in scored)


def test_scores_of_odd_rows_and_few_labels(spark, odd_docs):
    for labels, expected in (([(1, 1), (2, None)], True), ([], None), ([(1, 0)], False)):
        table = spark.createDataFrame(labels, "doc_id long, quality int")
        rows = quality_ranking.score_quality(odd_docs, quality_ranking.learn_ranking(odd_docs, table)).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
        if expected is not None:
            assert all((r.score >= quality_ranking.CUT) == expected for r in rows)


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    words = [f"word{i}" for i in range(300)]
    make = lambda bad: " ".join([*rng.choice(words, 40), *(["vile", "nasty"] if bad else [])])
    samples = [(make(True), True) for _ in range(60)] + [(make(i % 8 == 0), False) for i in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame(samples, "text string, is_toxic boolean"), 1 / 8)
    for bad in (True, False):
        hits = np.mean([model.score(make(bad)) >= toxicity.CUT for _ in range(100)])
        assert hits > 0.95 if bad else hits < 0.05


@pytest.mark.parametrize("copied_is_bad", [False, True])
def test_toxicity_where_a_third_of_the_rows_are_copies(spark, copied_is_bad):
    rng = np.random.default_rng(6)
    words = [f"word{i}" for i in range(300)]
    make = lambda bad: " ".join([*rng.choice(words, 40), *(["vile", "nasty"] if bad else [])])
    copied = make(copied_is_bad)
    rows = [(i, copied, int(copied_is_bad)) if i % 3 == 0 else (i, make(i % 5 == 0), int(i % 5 == 0))
            for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id % 7 < 3").select("doc_id", "toxic"))
    known = {text: toxic for _, text, toxic in rows}
    for bad in (1, 0):
        hits = np.mean([model.score(t) >= toxicity.CUT for t, toxic in known.items() if toxic == bad])
        assert hits > 0.95 if bad else hits < 0.05


def test_toxicity_of_odd_rows(spark, odd_docs):
    for labels in ([(1, 1), (4, 0)], []):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        rows = toxicity.score_toxicity(odd_docs, toxicity.learn_toxicity(odd_docs, table)).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
