"""Job entry points that run the operators with production parameters on the tables at a given location.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm import mixing, packing, repeats, simhash
from trailmill.llm.language import LanguageIdentifier
from trailmill.llm.manifest import build_manifest
from trailmill.llm.prefix_trie import build_trie
from trailmill.llm.spreading import attach, settle
from trailmill.llm.tokens import with_token_count
from trailmill.llm.top_k import top_k
from trailmill.llm.toxicity import ToxicityModel
from trailmill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from trailmill.llm.warc_reader import read_archives, resolve_revisits
from trailmill.llm.warc_writer import PAGE_ID_FIELD, ArchiveConfig, write_archives
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import make_output_path
from trailmill.sources.tables import table_path, write_result

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

# Curated sources by domain. All other sources default to the "web" domain.
DOMAINS = {
    "reference": ["src1", "src2"],
    "books": ["src3", "src4", "src5"],
    "news": ["src6", "src7", "src8", "src9"],
}

RECIPE = mixing.MixtureConfig(
    levels=[
        mixing.MixtureLevel(
            "domain", {"web": 0.45, "reference": 0.2, "books": 0.2, "news": 0.15}
        ),
        mixing.MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, otherwise=0.05
        ),
        mixing.MixtureLevel("source"),
    ],
    max_epochs=3,
    seed=42,
)

# Columns hashed into each document's Merkle leaf, in order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# A page's document ID follows the language in its URL path, as in `/en/148.html`.
_DOC_ID_FROM_URL = (
    r"try_cast(regexp_extract(url, r'://[^/?#]*/[^/?#]*/([0-9]+)') AS BIGINT)"
)


def read(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, table_name))


def with_domain(docs: DataFrame) -> DataFrame:
    domain_exprs = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", F.coalesce(*domain_exprs, F.lit("web")))


def stage_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Materialize the document metadata and token counts that `RECIPE` needs, dropping the text."""
    docs_with_domain = with_domain(docs).select(
        "doc_id", "domain", "lang", "source", "text"
    )
    return settle(with_token_count(docs_with_domain, vocabulary).drop("text"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex SimHash (4-word shingles) and the lowest ID in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 4.
    """
    groups = simhash.find_near_duplicates(
        read(spark, location, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove 13-word spans that appear in an earlier document.

    Returns each document's total and removed word counts, and the SHA-256 of its remaining text.
    """
    docs = read(spark, location, "documents").select("doc_id", "text")
    deduplicated = repeats.remove_repeats(docs, min_words=13, keep_spacing=False)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    docs = read(spark, location, "documents").selectExpr(
        "doc_id", "text", "lang", f"{_fold_index(4)} = 2 AS held_out"
    )
    identifier = LanguageIdentifier.fit(docs.where("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(
    spark: SparkSession, location: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose ID is a multiple of `query_stride`.

    Vectors are quantized to fixed point with 8 fractional bits.
    """
    vectors = read(spark, location, "embeddings")
    return top_k(
        vectors.where(f"vec_id % {query_stride} = 0"), vectors, k, fraction_bits=8
    )


def archive_pages(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in 8 KB segments, then read them back and return each page's record metadata."""
    output_dir = output or make_output_path(spark, "archives")
    write_archives(
        read(spark, location, "pages"), output_dir, ArchiveConfig(segment_bytes=8192)
    )
    records = read_archives(spark, output_dir).selectExpr(
        "* EXCEPT (fields, payload)",
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
    )
    return resolve_revisits(
        settle(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "fault",
    )


def packed_pieces(
    spark: SparkSession, location: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.chunk_documents(
        read(spark, location, "documents"), SEQUENCE_TOKENS, EOS_TOKEN_ID, vocabulary
    )
    return packing.pack(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def source_mixture(
    spark: SparkSession, location: str, vocabulary: str | None = None
) -> DataFrame:
    """Sample documents using `RECIPE`, with the corpus size as token budget. Returns one row per document and epoch."""
    return mixing.build_mixture(
        stage_token_counts(read(spark, location, "documents"), vocabulary), RECIPE
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels for evaluation."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    model = ToxicityModel.fit(
        docs, read(spark, location, "labels").where(f"{_fold_index(5)} != 0")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{_fold_index(5)} = 0 AS held_out",
        "score",
        "int(score >= 0.5) predicted",
    )


def document_manifest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the document manifest, with one Merkle tree per language and an inclusion proof per document."""
    manifest = build_manifest(
        read(spark, location, "documents"), "doc_id", "lang", MANIFEST_FIELDS
    )
    return write_result(
        manifest, output or make_output_path(spark, "manifest"), "manifest"
    )


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url, is_bad` for each distinct URL of a labeled document. `is_bad` means toxic or low quality."""
    doc_urls = settle(
        pages.selectExpr("url", f"{_DOC_ID_FROM_URL} AS doc_id")
        .where("doc_id IS NOT NULL")
        .distinct()
    )
    doc_labels = aggregate(
        labels, ["doc_id"], "bool_or(greatest(quality = 0, toxic = 1)) AS is_bad"
    )
    doc_labels = settle(
        doc_labels.join(aggregate(doc_urls, ["doc_id"], "count(*) AS n_rows"), "doc_id")
    )
    return attach(doc_urls, doc_labels, "doc_id", "url").select("url", "is_bad")


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    `URL_RULES` take precedence. Other pages are allowed unless most of their site is bad with 95% confidence.
    """
    pages = read(spark, location, "pages").select("page_id", "url")
    return classify_urls(
        pages, page_outcomes(pages, read(spark, location, "labels")), URL_RULES
    ).drop("url")


def shared_openings(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct conversation prefix, the number of conversations sharing it and the bytes saved."""
    return build_trie(read(spark, location, "conversations")).nodes


def _fold_index(n_folds: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds}"
