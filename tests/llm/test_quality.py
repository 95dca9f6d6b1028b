"""Co-training over all unlabelled documents, and odd inputs of the quality classifier."""

import numpy as np
from pyspark.sql import functions as F

from clickrank.llm import quality


def _features(spark, views, parts=5):
    rows = [(k, *(view[k].tolist() for view in views)) for k in range(len(views[0]))]
    return spark.createDataFrame(rows, "doc_id bigint, content_view array<float>, metadata_view array<float>").repartition(parts)


def _two_views(count, seed=0):
    """Views that both tell the classes apart, and the classes."""
    random = np.random.RandomState(seed)
    truth = random.randint(0, 2, count)
    views = [random.normal(0, 1, (count, size)).astype(np.float32).astype(float) for size in (quality.CONTENT_FEATURES, quality.METADATA_FEATURES)]
    for view in views:
        view[:, 0] += 3 * truth
    return [view.astype(np.float32).astype(float) for view in views], truth


def test_spark_sums_equal_those_in_memory(spark):
    views, truth = _two_views(700)
    labels = np.where(np.arange(700) < 100, truth, -1)
    features = _features(spark, [view[100:] for view in views])
    here = quality.cotrain(views, labels)
    there = quality.cotrain([view[:100] for view in views], labels[:100], total=lambda measure: quality._total(features, measure))
    for one, other in zip(here.views, there.views):
        assert np.allclose(one.weights, other.weights, atol=1e-6)


def test_every_unlabelled_document_can_teach(spark):
    """Whichever tenth of the unlabelled documents changes, the classifiers change."""
    views, truth = _two_views(600)
    labels = spark.createDataFrame([(k, int(truth[k])) for k in range(100)], "doc_id bigint, quality int")
    weights = lambda given: np.concatenate([m.weights for m in quality.train(_features(spark, given), labels).views])
    before = weights(views)
    for start in (100, 550):
        changed = [view.copy() for view in views]
        for view in changed:
            view[start:start + 50, 1] += 2
        assert np.abs(weights(changed) - before).max() > 1e-3


def test_equally_sure_documents_are_not_labelled_at_once():
    """Documents with one and the same certainty lie at many places, so a cut-off takes only some of them."""
    views, _ = _two_views(2000)
    places = quality._place(np.full(2000, 2.5), quality._part(views))
    assert np.unique(places, return_counts=True)[1].max() < 0.08 * 2000


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    pages = spark.createDataFrame([("https://x.org/a/4", "<p>one"), ("https://x.org/b/4", None), (None, "<p>"), ("no number", "")], "url string, html string")
    labels = odd_docs.select("doc_id", F.pmod("doc_id", F.lit(2)).cast("int").alias("quality"))
    views = quality.page_view(pages)
    assert [row.doc_id for row in views.collect()] == [4]
    for docs in (odd_docs, no_docs):
        features = quality.add_content_view(docs.withColumn("source", F.lit(None).cast("string"))).join(views, "doc_id", "left").select(
            "doc_id", "content_view", quality.metadata_view().alias("metadata_view"))
        for given in (labels, labels.limit(0)):
            scored = quality.score_quality(features, quality.train(features, given)).collect()
            assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
