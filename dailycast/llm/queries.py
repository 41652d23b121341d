"""The operators of this package applied to the tables of a data folder, with production settings.

Every query takes ``(spark, data_dir)`` and covers all rows and whole texts of its tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm import bpe, centroids, contamination, lattice, licenses, merkle, neighbours, ngram_join, packing, passages, resampling, toxicity, url_templates
from dailycast.sources.workspace import ensure_checkpoint_dir

#: Hosts and paths that are always allowed or blocked.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words in urls of gambling, adult, drug, advertising and spam sites.
UNWANTED_SUBJECTS = ("adult", "ads", "bet", "bets", "betting", "casino", "gambling", "pharmacy", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: Share of the wanted documents that may weigh less than all selected ones.
LIGHT_SHARE = 0.001


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the class of near duplicates each belongs to, and how many others it is linked with."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage that starts earlier in the corpus, and a digest of the rest."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's url with its verdict. Urls that mention an unwanted subject label their templates as bad."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", url_templates.mentions("url", UNWANTED_SUBJECTS).alias("bad"))
    return url_templates.judge(pages, URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack(_table(spark, data_dir, "documents")).drop("ids")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones; the others are held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    labels = _table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def select_quality(docs: DataFrame, labels: DataFrame, max_wanted: int = 20_000) -> DataFrame:
    """``docs`` with ``log_weight`` and ``selected``: as many as weigh no less than nearly all documents of good quality.

    About ``max_wanted`` of the labels (doc_id, quality) with quality 1 tell what is wanted, chosen by a hash of their id. If no
    document has such a label, all are selected. Rows that tie with the last one drawn are selected too. Null and empty texts
    weigh 0. Repeated rows share one fate. Columns that ``docs`` has under the two names are replaced; all others stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    share = min(1.0, max_wanted / max(1, good.count()))
    chosen = good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003)).withColumn("wanted", F.lit(True))
    # the hash bounds the chosen labels, so each executor gets them and no text is shuffled
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    ratios = resampling.log_ratios(marked)
    keys = resampling.weigh(marked, ratios).select("wanted", "log_weight", resampling.draw_key().alias("key")).checkpoint()
    least = keys.filter("wanted").agg(F.percentile_approx("log_weight", LIGHT_SHARE, 10_000)).first()[0]
    weighed = resampling.weigh(docs, ratios)
    if least is None:
        return weighed.withColumn("selected", F.lit(True))
    size = keys.filter(F.col("log_weight") >= least).count()
    return weighed.withColumn("selected", resampling.draw_key() >= resampling.kth_largest(keys, "key", size))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their importance weight for good quality, and whether they are drawn for training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return select_quality(docs, _table(spark, data_dir, "labels")).select("doc_id", "log_weight", "selected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with the group of near duplicates each belongs to, and how many others it is linked with."""
    return lattice.linked_vectors(_table(spark, data_dir, "embeddings"))


def licensed_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of documents that state a licence, with its family."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text they decode to."""
    coded = bpe.encode(_table(spark, data_dir, "documents"), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether each still proves to belong to it when a seventh of them was altered.

    Altered documents are those whose id has a checksum that 7 divides: their ``n_chars`` is one more than in the manifest.
    """
    docs = _table(spark, data_dir, "documents")

    def digest(n_chars: Column) -> Column:
        return merkle.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    original = digest(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", original.alias("leaf"), F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    proven = merkle.manifest(leaves, group="lang", order="doc_id", digest="leaf")
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    result = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and a digest of the benchmark items they come from."""
    found = contamination.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector after five rounds around 40 centroids, with its distance and a digest of the centroid."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = centroids.cluster(vectors, k=40, dimensions=64, rounds=5, scale=256.0, seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
