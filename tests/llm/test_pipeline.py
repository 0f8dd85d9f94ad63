"""The pipeline's stages on small rows, with columns named like the operators' own results."""

from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.near_duplicates import near_duplicates

from .corpus import documents

CLASHING = ("score", "lang_pred", "guess", "readable", "keep", "copy", "mix", "row", "others", "doc", "mark", "n_lines")


def test_columns_with_clashing_names_pass_all_stages(spark):
    docs = documents(spark).drop("keep")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name) for name in CLASHING])
    docs = corpus_pipeline.saved(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, ""))
        assert docs.schema.simpleString() == before.schema.simpleString()
        kept = docs.collect()
        assert kept and all(r[name] == f"{name} of {r.doc_id}" for r in kept for name in CLASHING)
        assert {r.doc_id for r in kept} <= {r.doc_id for r in before.select("doc_id").collect()}


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, scratch_dir):
    documents(spark).drop("keep", "size").write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    first = {r.component_id for r in near_duplicates(documents(spark)).collect()}
    assert packed and packed <= {r.doc_id for r in documents(spark).collect()}
    assert len(packed) <= len(first)
