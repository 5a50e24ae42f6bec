"""The operators applied to the corpus tables, with their production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import alignment, fingerprints, html_text, mixing, near_dedup, packing, quality, repeats, sharding, token_counts, token_files, toxicity, vector_codes
from ledgerline.llm.storage import new_folder, read_table, saved

SHARDS = 16
TOXIC_FROM = 0.3


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the probabilities of low quality and toxicity, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    categories = {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")}
    rows = toxicity.examples(docs, read_table(spark, tables_dir, "labels"), categories).collect()
    chain = toxicity.fit_chain([(r.text or "").encode() for r in rows], {name: [r[name] for r in rows] for name in categories})
    return toxicity.scored(docs.select("doc_id", "text"), chain).withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words and its tokens under the unigram model."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its measures, whether it breaks a rule itself, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measures = saved(quality.measured(docs, keep_text=False), "measures")
    hosts = saved(quality.host_verdicts(measures), "hosts")
    return quality.judged(measures, hosts).drop("source")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page the main text of its article."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extracted(pages)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in the document and in its sequence, and a checksum of its ids."""
    pieces = packing.packed(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def fingerprints_of_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the fingerprints of its text and of an edited one, and their likeness."""
    return fingerprints.compared(fingerprints.with_next_text(read_table(spark, tables_dir, "documents")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size, its shard and its place there, with nearly equal bytes in each shard."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        sharding.slot_of("doc_id").alias("virtual_slot"),
    )
    loads = saved(sharding.slot_loads(records), "slot-loads")
    slot_map = saved(sharding.balanced_map(loads, SHARDS), "slot-map")
    return sharding.placed(records, slot_map, loads, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    taken = mixing.copies(sizes, saved(mixing.source_targets(sizes), "targets"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the group of near duplicates that it belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def without_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it is repeated elsewhere, a checksum of the rest, and how many passages it shares, shorter ones included."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeats.deduplicated(docs, passages=True)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_passages")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its place and length in the token files that are written of all texts, and a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    files = token_files.written(docs, new_folder(spark, "tokens"))
    return token_files.documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how the tokens of two vocabularies fall together, and how usual its links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    texts = alignment.aligned(docs).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups")
    texts = saved(texts, "aligned")
    links = alignment.rated(texts, alignment.pair_counts(texts), "row")
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return texts.drop("pairs", "times").join(links, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *figures, "groups_sha256")


def vector_codes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector its code and error, the error of all vectors of its label, and a checksum of the codebooks."""
    vectors = vector_codes.usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    codebooks = vector_codes.fitted(vectors)
    codes = saved(vector_codes.coded(vectors, codebooks), "codes")
    # Read back from its files, so that Spark knows its size when it plans the join.
    errors = saved(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
