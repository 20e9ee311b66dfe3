"""Queries that run each corpus operator on a full table from ``source``, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.bpe import compile_codec
from bordereau.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    read_documents,
    read_tokenizer,
    collapse_whitespace,
)
from bordereau.llm.exact_dedup import DedupLedger
from bordereau.llm.language_id import train_language_identifier
from bordereau.llm.lexical_search import rank_documents
from bordereau.llm.manifest import write_manifest
from bordereau.llm.neighbours import build_index, search
from bordereau.llm.packing import chunk_documents, pack_chunks
from bordereau.llm.sharding import assign_shards
from bordereau.llm.simhash import cluster_near_duplicates
from bordereau.llm.substring_dedup import remove_repeated_passages
from bordereau.llm.token_store import TokenStore, read_store_keys, write_token_store
from bordereau.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from bordereau.llm.url_filter import ALLOW, BLOCK, UrlFilter, create_rule_table
from bordereau.sources.scratch import session_folder
from bordereau.sources.tables import read_named_table, get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_END_ID = 2
SHARDS = 24
NEIGHBOURS = 20
QUERY_STRIDE = 20

# Default URL filter rules for crawled pages, as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts
)
SELECT u.*, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS total FROM counts
), scores AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // total))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN counts USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    docs = select_id_and_text(read_documents(spark, source))
    codec = compile_codec(docs, read_tokenizer(BYTE_TOKENIZER, tokenizer_folder))
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_dedup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. With a ledger ``target``, later runs read only new files."""
    ledger = DedupLedger(
        spark,
        get_table_path(source, "documents"),
        target or str(session_folder(spark, "dedup-ledger")),
    )
    ledger.catch_up()
    return ledger.groups().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    return build_packing_report(read_documents(spark, source), tokenizer_folder)


def build_packing_report(
    docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the packed chunks of ``docs`` with token id checksums. Ids are shuffled and kept only if ``with_ids``."""
    chunks = chunk_documents(
        docs, read_tokenizer(WORD_TOKENIZER, tokenizer_folder), PACKING_END_ID
    )
    token_cols = ["ids"] if with_ids else []
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    packed = pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_cols, "group", *token_cols
        )
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one of five folds held out."""
    scored = read_documents(spark, source).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        toxicity_model(spark, source).score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    labels = read_corpus_table(spark, source, "labels").where(_assign_fold(5) != 0)
    return train_toxicity_model(read_documents(spark, source), labels)


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, using an identifier trained with one of three folds held out."""
    docs = read_documents(spark, source).select(
        "doc_id", "text", "lang", (_assign_fold(3) == 1).alias("held_out")
    )
    identifier = train_language_identifier(docs.where("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", identifier.identify("text").alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score AS score"
    )


def token_store_round_trip(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read each one back by key."""
    folder = target or str(session_folder(spark, "token-store"))
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_folder)
    write_token_store(
        read_corpus_table(spark, source, "documents"), tokenizer, STORE_END_ID, folder
    )
    fetched = TokenStore.open(spark, folder).fetch(read_store_keys(spark, folder))
    return fetched.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, with recall measured against brute force."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    result = search(
        build_index(embeddings),
        embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0),
        NEIGHBOURS,
    )
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    assigned = assign_shards(
        read_corpus_table(spark, source, "documents"),
        shards=SHARDS,
        text_crc32=checksum,
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def simhash_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, source))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and the digest of its remaining text."""
    cleaned = remove_repeated_passages(
        select_id_and_text(read_documents(spark, source))
    )
    text_digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def manifest_audit(
    spark: SparkSession, source: str, copy: str | None = None, target: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest to ``target`` and verify ``copy`` (default: ``source``) against it."""
    return build_audit_report(
        read_documents(spark, source), read_documents(spark, copy or source), target
    )


def build_audit_report(
    docs: DataFrame, copy: DataFrame, target: str | None = None
) -> DataFrame:
    """Audit ``copy`` against the manifest of ``docs``, replacing each proof with its digest."""
    manifest = write_manifest(
        docs, target or str(session_folder(docs.sparkSession, "manifest"))
    )
    digest = "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) AS proof_sha256"
    audited = manifest.audit(copy)
    return audited.selectExpr(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified", "status"
    )


def url_verdicts(
    spark: SparkSession, source: str, rules: str | None = None
) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. ``rules`` names a custom rule table."""
    rules_df = (
        read_named_table(spark, rules) if rules else create_rule_table(spark, URL_RULES)
    )
    return UrlFilter(rules_df).judge(read_corpus_table(spark, source, "pages"))


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item, to detect possible benchmark contamination."""
    return rank_documents(
        read_documents(spark, source), read_corpus_table(spark, source, "benchmark")
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Rows with a null id get a null fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
