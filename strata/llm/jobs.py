"""One job for each corpus operator: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the tables as ``<name>.parquet``.  Each job runs its
operator over the whole table with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    digests,
    discriminant,
    mixing,
    notices,
    packing,
    rule_list,
    secrets,
    simhash,
    spelling,
    subvectors,
    token_files,
    unigram,
    urls,
)
from strata.session import run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files, and index what these decode to."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_index(spark, path)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality as learned from the labelled ones."""
    return discriminant.score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all documents' texts in a new digest index and say which document keeps each text."""
    path = run_dir(spark, "digest_index")
    index = digests.DigestIndex(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)
    return index.add(_table(spark, source_dir, "documents")).drop("key", "tie")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by SimHash of three-word shingles at three bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", "fingerprint", F.col("component_id"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge each document by fixed limits and by rules learned from the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    return rule_list.judge(docs, rule_list.learn_rules(docs, _table(spark, source_dir, "labels"))).drop("row")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all documents for licence notices, also misspelt ones."""
    return notices.scan_licenses(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return urls.filter_urls(_table(spark, source_dir, "pages"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find secrets in all documents; a source is an owner, and each document a repository of its own."""
    return secrets.scan_secrets(_table(spark, source_dir, "documents"), owner="source", repository="doc_id")


#: Share of a training corpus's tokens by domain, as labelled documents tell them.
MIXTURE = {"civil": 0.97, "toxic": 0.03}


def mixing_rates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """How often to take each of ``docs`` for toxic text to have its small share; no document more than once."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "civil")
    labelled = _table(spark, source_dir, "labels").select("doc_id", domain.alias("domain"))
    return mixing.mix_sources(docs, labelled, MIXTURE, anchor="civil", most=1.0)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the rate of each document to the target mixture."""
    return mixing_rates(spark, _table(spark, source_dir, "documents"), source_dir).drop("key", "tie")


def pieces() -> unigram.Vocabulary:
    """The vocabulary of the SentencePiece jobs; its model gives merge ranks for scores."""
    return unigram.read_vocabulary(_tokenizer("piece_bpe_32k.model"), ranked=True)


def sentence_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode these again."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return unigram.tokenize(docs, pieces()).select("doc_id", "n_tokens", "ids", "decoded")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids."""
    return subvectors.cluster_vectors(_table(spark, source_dir, "embeddings"))


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 tokens, and give a checksum of each piece's ids."""
    packed = packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the words of all documents with their spelling variants."""
    return spelling.group_spellings(spelling.count_words(spelling.word_runs(_table(spark, source_dir, "documents"))))
