"""The corpus operators over a folder of tables: ``documents`` (doc_id, text,
...), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role,
text). Each function takes a session and the folder, or the rows themselves, and
returns one row a document, page, piece, conversation or word."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import backoff_scores as backoff
from ledgerline.llm import chat_format, decontaminate, line_quality, main_text, merkle_manifest, packing
from ledgerline.llm import quality_kernel, secret_scan, simhash, spelling_variants, token_blocks, toxicity
from ledgerline.llm.samples import held_out, sample_ids
from ledgerline.llm.subword import read_tokenizer
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table

END_ID = 2
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
#: Documents that lend their words to the training of the secret scan.
IDENTIFIER_DOCUMENTS = 2000


def tokenizer_file(name: str) -> str:
    """A tokenizer file's text, from the folder ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids as packed blocks and reads them back:
    each document's place in the corpus, its length and a checksum."""
    path = work_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(
        read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID
    )
    documents = token_blocks.read_token_blocks(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _ordinary_strings(word: Column) -> list[Column]:
    """What a word can look like in names, paths, links and dates, and other
    strings without a secret, together over all characters of a token."""
    lower, title, upper = F.lower(word), F.initcap(word), F.upper(word)
    number = F.pmod(F.xxhash64(word), F.lit(2_000_000_000))
    time = F.timestamp_seconds(number)
    letters = F.substring(F.regexp_replace(F.base64(F.unhex(F.md5(word))), "[^A-Za-z]", ""), 1, 5)
    uuid = F.regexp_replace(F.md5(word), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return [
        word,
        F.concat(lower, title, title),
        F.concat_ws("_", upper, upper, number % 100),
        F.concat_ws("_", title, title, F.date_format(time, "yyyy")),
        F.concat_ws("-", lower, number % 1000, lower),
        F.concat_ws("/", F.lit(""), lower, F.date_format(time, "yyyy/MM/dd"), title, lower),
        F.concat_ws("/", upper, F.concat(F.substring(lower, 1, 1), number % 10), F.concat(title, title), F.upper(letters)),
        F.concat_ws("/", F.concat(F.upper(letters), number % 10), F.concat(F.lower(letters), title), lower),
        F.concat(lower, F.lit("="), lower, F.lit("+"), title, F.lit("+"), number % 100),
        F.date_format(time, "yyyy-MM-dd'T'HHmmss'Z'"),
        F.date_format(time, "yyyyMMddHHmmss"),
        uuid,
        F.upper(uuid),
        F.repeat(F.substring(F.lit("-=_+/"), (number % 5 + 1).cast("int"), F.lit(1)), F.lit(8)),
    ]


def secret_samples(docs: DataFrame) -> DataFrame:
    """Labelled strings: ordinary ones made of the words of a bounded sample of
    documents, and digests of the same words, in base 64, as random strings."""
    chosen = F.broadcast(sample_ids(docs.select("doc_id"), IDENTIFIER_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    alone = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{3,}(?![A-Za-z0-9+/_=-])"
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(alone), F.lit(0))).alias("word"))
    digest = F.rtrim(F.base64(F.unhex(F.sha2("word", 256))), F.lit("="))
    both = [F.struct(text.alias("text"), F.lit(False).alias("is_random")) for text in _ordinary_strings(F.col("word"))]
    both.append(F.struct(digest.alias("text"), F.lit(True).alias("is_random")))
    return words.distinct().select(F.explode(F.array(*both)).alias("s")).select("s.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all their places."""
    docs = read_table(spark, tables_dir, "documents")
    log_odds = secret_scan.transition_log_odds(secret_samples(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), log_odds).alias("found"))

    def count(rank: int):
        return F.size(F.filter("found", lambda span: span["rank"] == rank)).cast("long")

    base = F.filter("found", lambda span: span["rank"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.describe_spans(base), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("found")).alias("spans"),
    )


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats, and whether to keep the document."""
    docs = read_table(spark, tables_dir, "documents")
    model = line_quality.train_line_model(docs, read_table(spark, tables_dir, "labels"))
    report = docs.select("doc_id", line_quality.line_quality(F.col("text"), model).alias("report"))
    return report.select("doc_id", "report.*")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        "passages.contaminated",
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's mean log score under an n-gram model of all others."""
    return backoff.backoff_scores(read_table(spark, tables_dir, "documents"))


def _predicted(docs: DataFrame, score, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is unseen."""
    docs = read_table(spark, tables_dir, "documents")
    known = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train_toxicity(docs, known.where("toxic = 1"), prior)
    return _predicted(docs, toxicity.toxicity_score(F.col("text"), model), TOXIC_FROM)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is unseen."""
    summaries = quality_kernel.summed_up(read_table(spark, tables_dir, "documents"))
    known = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality_kernel.train_quality(summaries, known)
    return _predicted(summaries, quality_kernel.quality_score(F.col("statistics"), model), GOOD_FROM)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as token ids and a loss mask, written and read back."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Writes ``turns`` (conv_id, turn, role, text) as token ids with a loss mask
    and sums up what the written conversations say and what a model learns."""
    spark, tokenizer = turns.sparkSession, tokenizer_file("byte_bpe_50k.json")
    path = work_dir(spark, "conversations")
    chat_format.format_conversations(turns, tokenizer).write.parquet(path)
    said = chat_format.read_conversations(spark.read.schema(chat_format.FORMATTED_SCHEMA).parquet(path), tokenizer)
    turn_texts = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_leaf(n_chars: Column | None = None) -> Column:
    """The digest of a row of ``documents``; ``n_chars`` may come from elsewhere."""
    own = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") if n_chars is None else n_chars, F.col("text")]
    return merkle_manifest.row_digest(*own)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, witness and roots in a Merkle tree a language."""
    leaves = read_table(spark, tables_dir, "documents").select("doc_id", "lang", document_leaf().alias("leaf"))
    manifest = merkle_manifest.build_manifest(leaves, digest="leaf", tree="lang", key="doc_id")
    return manifest.select("row.*", "subroot", "root", "witness")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with the common word each may be a variant of."""
    return spelling_variants.spelling_variants(read_table(spark, tables_dir, "documents"))
