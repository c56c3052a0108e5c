"""Benchmark contamination detection using a positional inverted index, in pure Spark SQL.

The index is partitioned by document: each file holds the posting lists for its own documents, sorted by term. Building
it needs no shuffle, and the postings of a frequent word are spread across all files. A search intersects the posting
lists of each phrase's two rarest terms, then reads the remaining lists only for the candidate documents.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are 64-bit hashes
of words, and each document is keyed by a 64-bit hash of its id and text.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.functions.sharing import with_shared_column
from tillhouse.llm.batches import text_or_empty
from tillhouse.operators.columns import column
from tillhouse.operators.distribution import (
    HASH_ENTRY_BYTES,
    as_lookup,
    broadcast_if_small,
)
from tillhouse.workspace import materialize, make_unique_name

WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Postings are joined on position bins of this many words, to limit fan-out when a word repeats throughout a text.
STRETCH_WORDS = 32


def _extract_words(text: str) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z and hash the word. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(word) == length(word)
    return xxhash64(
        when(is_ascii, lower(word)).otherwise(
            translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


def document_key(key: str = "doc_id", text: str = "text") -> Column:
    """Return the ``document`` hash key that identifies a row in the index."""
    return xxhash64(column(key), column(text))


def build_index(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Materialize and return one posting (``term``, ``document``, zero-based ``position``) per word."""
    keyed = documents.select(
        document_key(key, text).alias("document"), column(text).alias("text")
    )
    words = keyed.select(
        "document", posexplode(_extract_words("text")).alias("position", "word")
    )
    postings = words.select(
        _normalize_term(col("word")).alias("term"), "document", "position"
    )
    return materialize(postings.sortWithinPartitions("term"), "postings")


def build_item_windows(
    items: DataFrame, window_words: int, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Return the sliding windows of ``window_words`` words per ``item_id``, as ``terms`` and their hash, ``phrase``.

    A shorter item produces a single window, and an item with no words produces none.
    """
    texts = items.select(column(key).alias("item_id"), column(text).alias("text"))
    terms = with_shared_column(
        texts, "all_terms", transform(_extract_words("text"), _normalize_term)
    ).filter("size(all_terms) > 0")
    starts = sequence(lit(0), greatest(size("all_terms") - window_words, lit(0)))
    offsets = sequence(lit(0), least(size("all_terms"), lit(window_words)) - 1)
    ngrams = transform(
        starts,
        lambda start: transform(
            offsets, lambda offset: col("all_terms")[start + offset]
        ),
    )
    windows = terms.select("item_id", explode(ngrams).alias("terms"))
    return materialize(
        windows.distinct().withColumn("phrase", xxhash64("terms")), "windows"
    )


def _filter_postings(
    index: DataFrame, terms: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Filter the index to ``terms`` with a semi join, broadcasting them if small enough to avoid a shuffle.

    A benchmark has far fewer distinct words than windows, so its terms can be broadcast even when its phrases cannot.
    """
    query_terms = broadcast_if_small(
        terms.toDF("term").distinct(), vocabulary_size * HASH_ENTRY_BYTES
    )
    return index.join(query_terms, "term", "left_semi")


def _order_probes_by_frequency(
    index: DataFrame, phrases: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Return each phrase's ``probes`` (term and offset), rarest first. Drop phrases with a term not in the index."""
    probes = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
    frequencies = (
        _filter_postings(index, probes.select("term"), vocabulary_size)
        .groupBy("term")
        .count()
    )
    sorted_probes = sort_array(collect_list(struct("count", "offset", "term")))
    return (
        probes.join(as_lookup(frequencies), "term", "left")
        .groupBy("phrase")
        .agg(sorted_probes.alias("probes"))
        .filter("probes[0].count IS NOT NULL")
    )


def _join_postings(expected: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join expected terms to postings within ``slop`` words of ``start + offset``, adding the distance as ``shift``."""
    target_pos = col("start") + col("offset")
    bins = sequence(
        floor((target_pos - slop) / STRETCH_WORDS),
        floor((target_pos + slop) / STRETCH_WORDS),
    )
    postings = postings.withColumn("stretch", floor(col("position") / STRETCH_WORDS))
    joined = expected.withColumn("stretch", explode(bins)).join(
        postings, ["document", "term", "stretch"]
    )
    return joined.withColumn("shift", F.abs(col("position") - target_pos)).filter(
        col("shift") <= slop
    )


def find_phrases(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Return all phrase matches for ``windows`` as ``phrase``, ``document``, ``start``, ``words`` and ``shift``.

    The rarest term anchors the start of a phrase. The phrase matches if every other term is within ``slop`` words of
    its expected position; one word in the document may match several occurrences in the phrase. ``shift`` is the
    maximum displacement of any term, so 0 means an exact match. All exact matches are found regardless of ``slop``.
    """
    phrases = windows.select("phrase", "terms").distinct()
    all_terms = windows.select(posexplode("terms").alias("offset", "term"))
    stats = all_terms.selectExpr(
        "count_if(offset = 0)", "count(*)", "count(DISTINCT term)"
    )
    window_count, probe_count, vocabulary_size = stats.first()
    plans = materialize(
        _order_probes_by_frequency(index, phrases, vocabulary_size), "phrases"
    )

    def get_postings(term_expr: str) -> DataFrame:
        return _filter_postings(index, plans.selectExpr(term_expr), vocabulary_size)

    next_rarest_expr = "probes[least(1, size(probes) - 1)]"
    rarest_probes = plans.selectExpr(
        "phrase", "inline(slice(probes, 1, 1))", f"{next_rarest_expr} AS next"
    )
    rarest_probes = broadcast_if_small(
        rarest_probes, 2 * window_count * HASH_ENTRY_BYTES
    )
    anchors = get_postings("probes[0].term").join(rarest_probes, "term")
    expected = anchors.selectExpr(
        "phrase", "document", "position - offset AS start", "next.term", "next.offset"
    )
    pair_matches = _join_postings(
        expected, get_postings(f"{next_rarest_expr}.term"), slop
    )
    candidates = materialize(
        pair_matches.select("phrase", "document", "start").distinct(), "candidates"
    )

    candidate_docs = materialize(candidates.select("document").distinct(), "suspects")
    candidate_docs = broadcast_if_small(
        candidate_docs, candidate_docs.count() * HASH_ENTRY_BYTES
    )
    postings = get_postings("explode(probes.term)").join(
        candidate_docs, "document", "left_semi"
    )
    with_probes = candidates.join(
        broadcast_if_small(plans, (window_count + probe_count) * HASH_ENTRY_BYTES),
        "phrase",
    )
    expected = with_probes.selectExpr(
        "phrase", "document", "start", "size(probes) AS words", "inline(probes)"
    )
    match_keys = ["phrase", "document", "start", "words"]
    nearest = (
        _join_postings(expected, postings, slop)
        .groupBy(*match_keys, "offset")
        .agg(F.min("shift").alias("shift"))
    )
    matched = nearest.groupBy(*match_keys).agg(
        F.max("shift").alias("shift"), count("*").alias("terms_found")
    )
    return matched.filter("terms_found = words").drop("terms_found")


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Measure each document's overlap with the ``text`` of the benchmark items, which are keyed by ``item_id``.

    Adds ``n_words``; ``n_hit``, the number of words covered by exact window matches; ``contaminated``, whether there
    is an exact match; ``items``, the sorted ids of items with an exact match; and ``near_items``, the ids of other
    items with a window that matches within ``slop``. Existing columns with these names are replaced.

    Null document and item texts are treated as empty. Every row gets its own result, even with a null or duplicate
    id. Items with the same id count once, and an item with a null id contributes hits but is not listed. An empty
    benchmark marks no documents as contaminated, and an empty corpus gives an empty result.
    """
    windows = build_item_windows(benchmark, window_words)
    matches = materialize(
        find_phrases(build_index(documents, key, text), windows, slop), "matches"
    )

    covered = matches.filter("shift = 0").selectExpr(
        "document", "explode(sequence(start, start + words - 1)) AS word"
    )
    hits = covered.groupBy("document").agg(count_distinct("word").alias("n_hit"))
    per_phrase = matches.groupBy("document", "phrase").agg(
        F.min("shift").alias("shift")
    )
    per_item = (
        per_phrase.join(windows, "phrase")
        .groupBy("document", "item_id")
        .agg(F.min("shift").alias("shift"))
    )
    items = per_item.groupBy("document").agg(
        expr("sort_array(collect_list(item_id) FILTER (WHERE shift = 0))").alias(
            "items"
        ),
        expr("sort_array(collect_list(item_id) FILTER (WHERE shift > 0))").alias(
            "near_items"
        ),
    )
    overlap_col = make_unique_name("finding")
    overlaps = materialize(
        items.join(hits, "document", "left").select(struct("*").alias(overlap_col)),
        "findings",
    )
    size_bytes = (
        overlaps.agg(
            F.sum(HASH_ENTRY_BYTES + 4 * octet_length(to_json(overlap_col)))
        ).first()[0]
        or 0
    )

    overlap = col(overlap_col)
    join_condition = document_key(key, text) == overlap["document"]
    output_columns = {
        "n_words": size(_extract_words(text)).cast("long"),
        "n_hit": coalesce(overlap["n_hit"], lit(0)),
        "contaminated": overlap["n_hit"].isNotNull(),
        "items": coalesce(overlap["items"], array()),
        "near_items": coalesce(overlap["near_items"], array()),
    }
    joined = documents.join(
        broadcast_if_small(overlaps, size_bytes), join_condition, "left"
    )
    return joined.withColumns(output_columns).drop(overlap_col)
