"""Detect license names and notices by diagonal voting, using only built-in DataFrame functions.

Each word k-gram in a document is hashed and joined to its positions in the templates. Each hit
votes for its diagonal: the document position minus the template position. An exact match fills one
diagonal, and each inserted or deleted word shifts the remaining hits to an adjacent one. Nearby
diagonals are merged into a band, within which the template is aligned to the document.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    ifnull,
    inline,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from biblake.llm.corpus import DOCUMENT_KEY_COLUMNS, annotate_documents, document_key
from biblake.llm.license_texts import TEMPLATES, LicenseTemplate

# Words per k-gram; reduced if a template is shorter or its allowed edits could break every k-gram.
GRAM_WORDS = 3

# Templates are broadcast, so limit their length in characters, both individually and in total.
MAX_TEMPLATE_LENGTH = 60_000
MAX_TOTAL_LENGTH = 5_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Add ``licenses``: each document's template matches sorted by position, or an empty array.

    Each match has a half-open word span (``start``, ``end``), a ``template`` index, a ``label``,
    and a ``score`` of at least ``min_score``, defined as 1 - word edit distance / template length.
    All exact matches are reported; a fuzzy match is dropped if a higher-scoring match overlaps at
    least half of it. See ``corpus`` for how edge-case rows are handled.
    """
    lengths = [len(template.text) for template in templates]
    if (
        not lengths
        or max(lengths) > MAX_TEMPLATE_LENGTH
        or sum(lengths) > MAX_TOTAL_LENGTH
    ):
        raise ValueError("templates are missing, or too large to broadcast")
    exploded_templates = posexplode(lit([list(template) for template in templates]))
    max_gram_size = expr("int(greatest(size(words) DIV (edits + 1), 1))")
    templates_df = (
        docs_df.sparkSession.range(1, numPartitions=1)
        .select(exploded_templates.alias("template", "given"))
        .select(
            "template",
            col("given")[0].alias("label"),
            tokenize_license_text(col("given")[1]).alias("words"),
        )
        .where("size(words) > 0")
        .withColumn("edits", floor(F.size("words") * (1 - min_score) + 1e-9))
        .withColumn("gram", least(max_gram_size, lit(GRAM_WORDS)))
    )
    gram_sizes, max_template_words = templates_df.agg(
        collect_set("gram"), F.max(F.size("words"))
    ).first()
    if not gram_sizes:
        raise ValueError("no template has any words")

    matches_df = _verify_bands(
        _find_diagonal_bands(
            _find_gram_hits(docs_df, templates_df, sorted(gram_sizes))
        ),
        templates_df,
    )
    match = struct("start", "end", "template", "label", "score")
    doc_matches_df = (
        _drop_dominated_matches(matches_df, 2 * max_template_words)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(match).alias("found"))
    )
    return annotate_documents(
        docs_df, doc_matches_df, licenses=coalesce(sort_array("found"), array())
    )


def tokenize_license_text(text: Column) -> Column:
    """Lowercase A-Z and split into tokens of ASCII letters, digits and non-ASCII characters."""
    lowercased = translate(
        ifnull(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.filter(split(lowercased, _SEPARATORS), lambda word: word != "")


def _gram_hash(size: int) -> Column:
    gram_words = (get("words", col("position") + offset) for offset in range(size))
    return xxhash64(lit(size), *gram_words)


def _find_gram_hits(
    docs_df: DataFrame, templates_df: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Join document k-grams to template k-grams on their hash, returning one row per hit.

    The first hit of each run includes a ``passage``: the document words spanning the template,
    padded on each side by the allowed edit count. This avoids shuffling full texts for verification.
    """
    exploded_words = posexplode_outer("words").alias("position", "word")
    prev_word = get("words", col("position") - 1)
    template_gram_hash = coalesce(
        *(when(col("gram") == size, _gram_hash(size)) for size in gram_sizes)
    )
    template_grams_df = (
        templates_df.select("*", exploded_words)
        .where("position + gram <= size(words)")
        .withColumns(
            {
                "hash": template_gram_hash,
                "length": F.size("words"),
                "previous": prev_word,
            }
        )
        .selectExpr(
            "hash",
            "template",
            "edits",
            "gram",
            "length",
            "previous",
            "position AS offset",
        )
    )
    doc_grams_df = (
        docs_df.select(
            *document_key(), tokenize_license_text(col("text")).alias("words")
        )
        .select("*", exploded_words)
        .withColumn("hash", explode(array(*map(_gram_hash, gram_sizes))))
    )
    passage_start = expr("int(greatest(diagonal - edits, 0))")
    passage = F.slice(
        "words",
        passage_start + 1,
        expr("int(diagonal + length + edits)") - passage_start,
    )
    return (
        doc_grams_df.join(broadcast(template_grams_df), "hash")
        .withColumn("diagonal", expr("position - offset"))
        .withColumn(
            "passage", when(prev_word == col("previous"), None).otherwise(passage)
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "template",
            "edits",
            "gram",
            "length",
            "diagonal",
            "position",
            "passage",
        )
    )


def _find_diagonal_bands(hits_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return each band's best ``diagonal`` and ``passage``.

    A ``full`` diagonal is an exact match and is never merged. One edit breaks at most k k-grams,
    so bands missing more votes than the allowed edits can account for are pruned.
    """
    key_columns = [*DOCUMENT_KEY_COLUMNS, "template"]
    diagonals_df = hits_df.groupBy(
        *key_columns, "edits", "gram", "length", "diagonal"
    ).agg(
        F.size(collect_set("position")).alias("votes"),
        first("passage", ignorenulls=True).alias("passage"),
    )
    diagonal_window = Window.partitionBy(*key_columns).orderBy("diagonal")
    exceeds_max_gap = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "edits"
    )
    best_diagonal = max_by(
        struct("diagonal", "passage", "full"), struct("votes", -col("diagonal"))
    )
    return (
        diagonals_df.withColumn("full", expr("votes = length - gram + 1"))
        .withColumn(
            "opens", exceeds_max_gap | col("full") | lag("full").over(diagonal_window)
        )
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy(*key_columns, "edits", "gram", "length", "band")
        .agg(F.sum("votes").alias("total"), best_diagonal.alias("best"))
        .where("total > length - gram * (edits + 1)")
        .select(*key_columns, "best.*")
    )


def _verify_bands(bands_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each band's best-aligned span if it is within the template's allowed edit distance."""
    exact_span = expr(
        "(0L AS distance, diagonal + size(words) AS end, diagonal AS start)"
    )
    span = when(col("full"), exact_span).otherwise(_closest_span())
    return (
        bands_df.join(broadcast(templates_df), "template")
        .select("*", inline(array(span)))
        .where("distance <= edits")
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "end",
            "template",
            "label",
            expr("1 - distance / size(words) AS score"),
        )
        .distinct()
    )


def _closest_span() -> Column:
    """Return the minimum edit ``distance`` of any ``passage`` span, with its ``end`` and ``start``.

    Uses banded dynamic programming with one cell per diagonal, iterating over antidiagonals so each
    step depends only on the previous state. A cell stores its edit count times the band width, plus
    an offset that grows for earlier starts. Ties go to the earliest end, then the latest start.
    """
    length = F.size("words")
    band_width = 2 * col("edits") + 1
    band_start = col("diagonal") - col("edits")

    def update_band(cells: Column, step: Column) -> Column:
        def update_cell(cell: Column, index: Column) -> Column:
            offset = shiftright(step - index, 1)
            passage_word = get(
                "passage", (offset + index + least(band_start, lit(0))).cast("int")
            )
            substitution_cost = when(
                passage_word == get("words", offset), cell
            ).otherwise(cell + band_width)
            indel_cost = (
                least(get(cells, index - 1), get(cells, index + 1)) + band_width
            )
            is_active = ((step - index) % 2 == 0) & offset.between(0, length - 1)
            return when(is_active, least(substitution_cost, indel_cost)).otherwise(cell)

        return transform(cells, update_cell)

    def decode_span(cell: Column, index: Column) -> Column:
        return struct(
            floor(cell / band_width).alias("distance"),
            (band_start + index + length).cast("int").alias("end"),
            (band_start + band_width - 1 - cell % band_width)
            .cast("int")
            .alias("start"),
        )

    steps = sequence(lit(0), (2 * length + band_width - 3).cast("int"))
    cells = aggregate(steps, sequence(band_width - 1, lit(0)), update_band)
    return array_min(transform(cells, decode_span))


def _drop_dominated_matches(matches_df: DataFrame, search_radius: int) -> DataFrame:
    """Drop matches that are at least half covered by a higher-scoring match.

    Related licenses have similar notices, so one passage can match several templates.
    """
    neighbor_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
        .orderBy("start")
        .rangeBetween(-search_radius, search_radius)
    )

    def is_dominated_by(other: Column) -> Column:
        overlap = least("end", other["end"]) - greatest("start", other["start"])
        return (other["score"] > col("score")) & (2 * overlap >= expr("end - start"))

    nearby_matches = collect_list(struct("start", "end", "score")).over(neighbor_window)
    return (
        matches_df.withColumn("rivals", nearby_matches)
        .where(~exists("rivals", is_dominated_by))
        .drop("rivals")
    )
