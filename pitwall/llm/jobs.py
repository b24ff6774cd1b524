"""Jobs over the landed text tables of one folder, one per operator.

Each takes a session and the folder with ``documents``, ``pages``, ``labels``
and ``embeddings``, applies its operator to the whole table and returns one
digest row per input row (or per piece or neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import disclosure, mixing, neighbours, packing, phrases, quality_rules, repeats
from pitwall.llm import secrets, simhash, toxicity, url_filter, warc
from pitwall.llm.tables import read
from pitwall.session import new_work_dir

# Hosts and paths that the crawl's owner has decided about.
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, by language."""
    return quality_rules.judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to keep by their address."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, root, "documents"), digest=True)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, later sources weighing more."""
    return mixing.mixed_sizes(read(spark, root, "documents"), mixing.repeating_weights(1, 2, 3))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is; a quarter of the documents, dealt by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity.score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"), held_out)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle_words=3, max_distance=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (packing.pack_documents(read(spark, root, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset", "tier", "step_group"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it (kind ``term``)."""
    found = disclosure.find_disclosures(read(spark, root, "documents"))
    base, terms = disclosure.written(F.col("base")), disclosure.written(F.col("terms"), F.lit("term"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the archives' records."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, told apart into live ones and widely copied examples."""
    found, all_ = secrets.find_secrets(read(spark, root, "documents")), F.col("secrets")
    base = F.filter(all_, lambda s: s["kind"].isin(*secrets.KINDS))
    counts = [F.size(F.filter(all_, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(all_).alias("spans"),
                        secrets.written(F.filter(all_, lambda s: s["live"])).alias("live"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.mine_phrases(read(spark, root, "documents"))
