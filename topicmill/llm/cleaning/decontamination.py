"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Texts are converted to *templates*, which replace those three token types with typed placeholders
(*slots*). Sliding windows over the document templates are hash-joined with the benchmark's. A
matching window is a leak if its slots hold the item's original values or a consistent one-to-one
substitution of them. For example, "Ann gives Bob 3 kg and Bob ..." matches "Eve gives Tom 7 lb and
Tom ...", but not "Eve gives Tom 7 lb and Eve ...".

The first pass scans all documents and keeps only a hash per window. The second pass compares slots
for the matched documents, joining each window to every item that contains it. Items with the same
canonical form are deduplicated into one *entry*, so duplicate items add no work.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.support.rows import row_key, text_or_empty, exclude_rows
from topicmill.operators.joins import Lookup, join_lookup
from topicmill.sources.scratch import materialize, materialize_with_metrics

WINDOW_TOKENS = 10
# Items shorter than the window are matched in full, unless they are too short to be distinctive.
# Each word of a multi-word name counts towards this minimum.
MIN_TOKENS = 5
# Bloom filter size in 64-bit words: about 1 false positive in 70 at 10 million benchmark windows.
_BLOOM_WORDS = 2**21

_NAME_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = rf"{_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,3}}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_UNIT_SYMBOLS = list("$€£¥%°")
# English words for numbers, and for units of length, mass, volume, time and currency.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
_UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
""".split()


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_TOKENS
) -> DataFrame:
    """Report benchmark contamination for each input row.

    Returns doc_id, contaminated, verbatim_windows, reparameterised_windows and item_ids.

    ``benchmark`` has columns item_id and text. Matching ignores punctuation, whitespace and
    lowercasing or uppercasing of a whole passage. Every leaked item is listed, even if it overlaps
    with other items. Null or empty texts and items shorter than ``MIN_TOKENS`` never match. Rows
    with null ids and duplicate rows are evaluated by their text. Other columns are ignored, and
    empty input produces empty output.
    """
    joined_df = join_lookup(
        docs.select(row_key()),
        _find_contaminated_rows(docs, benchmark, window_size),
        ["row_key"],
        "left",
    )
    return joined_df.selectExpr(
        "row_key.doc_id AS doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "nvl(verbatim_windows, 0) AS verbatim_windows",
        "nvl(reparameterised_windows, 0) AS reparameterised_windows",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_TOKENS
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all input columns."""
    return exclude_rows(docs, _find_contaminated_rows(docs, benchmark, window_size))


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per contaminated ``row_key``, with its window counts and leaked item ids."""
    entries, widths, case_modes = _entries(benchmark, window_size)
    window_index = Lookup.computed(_index_benchmark_windows(entries, widths))
    templates = Lookup.computed(window_index.rows.select("template_hash").distinct())
    texts = docs.select(row_key(), "text")
    hashes = _explode_windows(_build_case_variants(texts, case_modes), widths).select(
        "row_key", "template_hash"
    )
    if not templates.is_small:
        hashes = materialize(_apply_bloom_filter(hashes, templates.rows))
    matched_keys = (
        templates.join_to(hashes, ["template_hash"], "semi")
        .select("row_key")
        .distinct()
    )
    candidates = join_lookup(texts, matched_keys, ["row_key"], "semi").distinct()

    windows = _slice_to_window(
        _explode_windows(_build_case_variants(candidates, case_modes), widths)
    )
    matches = _add_slot_hashes(templates.join_to(windows, ["template_hash"], "semi"))
    matches = matches.withColumn("key", F.explode(F.array("template_hash", "filling")))
    passages = _find_leaked_passages(
        window_index.join_to(materialize(matches), ["template_hash", "key"])
    )
    passages = join_lookup(passages, entries.select("entry", "items"), ["entry"])

    def union_arrays(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column)))

    verbatim = union_arrays("verbatim")
    reparameterised = F.array_except(union_arrays("refilled"), verbatim)
    return passages.groupBy("row_key").agg(
        F.size(verbatim).cast("bigint").alias("verbatim_windows"),
        F.size(reparameterised).cast("bigint").alias("reparameterised_windows"),
        F.sort_array(union_arrays("items")["item_id"]).alias("item_ids"),
    )


def _find_leaked_passages(matches: DataFrame) -> DataFrame:
    """Return passages that leak an ``entry``, with their ``verbatim`` and ``refilled`` windows.

    Windows with the same offset between document position and item position form one passage. A
    single window with an inconsistent slot pattern rules the passage out as a reparameterised copy.
    """
    window_id = F.xxhash64("position", "template_hash")
    is_verbatim = F.col("filling") == F.col("item_filling")
    is_consistent = F.bool_and(F.col("pattern") == F.col("item_pattern"))
    is_reparameterised = is_consistent & (F.count("*") >= F.max("windows_needed"))
    passages = matches.groupBy(
        "row_key", "entry", F.col("position") - F.col("item_position")
    ).agg(
        F.collect_list(F.when(is_verbatim, window_id)).alias("verbatim"),
        F.when(is_reparameterised, F.collect_list(window_id))
        .otherwise(F.array())
        .alias("refilled"),
    )
    passages = passages.select("row_key", "entry", "verbatim", "refilled")
    return passages.filter("size(verbatim) + size(refilled) > 0")


def _apply_bloom_filter(windows: DataFrame, templates: DataFrame) -> DataFrame:
    """Prefilter windows to reduce the shuffle when ``templates`` is too large to broadcast.

    Each template sets three bits in one word of a Bloom filter, whose fixed size bounds the
    broadcast.
    """
    word_index = F.expr(f"pmod(template_hash, {_BLOOM_WORDS})").alias("word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(template_hash >> {shift}))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = templates.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    probed = windows.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return probed.filter(bitmask.bitwiseAND(F.col("bits")) == bitmask).select(
        *windows.columns
    )


def _entries(
    benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, list[int], list[bool]]:
    """Return each distinct ``entry`` with its ``items``, plus the widths and case modes in use.

    An item with too few tokens after multi-word names are merged is marked ``caseless`` and
    compared word by word with the lowercased documents.
    """
    is_short = F.size("template") < min(MIN_TOKENS, window_size)
    items = _canonicalise(
        benchmark.select("item_id", "text", F.col("text").alias("given"))
    )
    # Names are detected by capitalisation, so single-case copies match the lowercased template.
    variants = F.explode(F.array("given", F.lower("given"))).alias("text")
    items = _canonicalise(items.select("item_id", is_short.alias("caseless"), variants))
    items = items.filter(~is_short)
    # Wrap ids in a struct so that collect_set keeps nulls.
    item_ids = F.collect_set(F.struct("item_id")).alias("items")
    dedup_keys = ["caseless", "words", "template"]
    entries = (
        items.groupBy(*dedup_keys)
        .agg(item_ids)
        .withColumn("entry", F.xxhash64(*dedup_keys))
    )
    entries = entries.withColumn(
        "item_width", F.least(F.size("template"), F.lit(window_size))
    )
    entries, metrics = materialize_with_metrics(
        entries, widths=F.collect_set("item_width"), cases=F.collect_set("caseless")
    )
    return (
        entries,
        sorted(metrics["widths"]) or [window_size],
        sorted(metrics["cases"]) or [False],
    )


def _index_benchmark_windows(entries: DataFrame, widths: list[int]) -> DataFrame:
    """Index every benchmark window by the join ``key`` that a document window must match.

    A window that is mostly slots would cause false positives, so on its own it can only match
    verbatim. An item with only such windows is matched on its full template: all its windows must
    match consecutively. An item with no literal tokens can only be identified by its exact values.
    """
    windows = _explode_windows(entries.drop("items"), widths).filter(
        "width = item_width"
    )
    windows = _add_slot_hashes(_slice_to_window(windows))
    is_distinctive = 2 * F.col("literals") >= F.col("width")
    by_entry = Window.partitionBy("entry")
    needs_full_match = ~F.bool_or(is_distinctive).over(by_entry) & (
        F.max("literals").over(by_entry) > 0
    )
    join_key = F.when(
        is_distinctive | needs_full_match, F.col("template_hash")
    ).otherwise(F.col("filling"))
    return windows.select(
        "template_hash",
        join_key.alias("key"),
        F.when(needs_full_match, F.count("*").over(by_entry))
        .otherwise(1)
        .alias("windows_needed"),
        "entry",
        *[
            F.col(name).alias(f"item_{name}")
            for name in ("position", "filling", "pattern")
        ],
    )


def _build_case_variants(texts: DataFrame, case_modes: list[bool]) -> DataFrame:
    """Canonicalise each text in its original case, lowercased for ``caseless`` entries, or both."""
    texts = texts.withColumn("caseless", F.explode(F.lit(case_modes)))
    return _canonicalise(
        texts.withColumn("text", F.expr("if(caseless, lower(text), text)"))
    )


def _canonicalise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased tokens (``words``) and a parallel ``template`` array."""

    def is_number(token: Column, word: Column) -> Column:
        return token.between("0", ":") | word.isin(_NUMBER_WORDS)

    def canonicalise_token(token: Column, index: Column) -> Column:
        word = F.get("words", index)
        follows_number = is_number(
            F.get("tokens", index - 1), F.get("words", index - 1)
        )
        return (
            F.when(is_number(token, word), "<number>")
            .when(
                word.isin(_UNIT_SYMBOLS) | (word.isin(_UNIT_WORDS) & follows_number),
                "<unit>",
            )
            .when((token != word) & token.rlike(f"^{_NAME_PATTERN}"), "<name>")
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.transform("tokens", canonicalise_token))
        .drop("text", "tokens")
    )


def _explode_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per window ``position`` and ``width``, with the window's ``template_hash``."""
    last_start = F.size("template") - min(widths)
    positions = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    ).alias("position")
    tokens = [
        F.get("template", F.col("position") + offset) for offset in range(max(widths))
    ]
    window_structs = [
        F.struct(
            F.lit(width).alias("width"),
            F.xxhash64("caseless", *tokens[:width]).alias("template_hash"),
        )
        for width in widths
    ]
    window_col = (
        window_structs[0]
        if len(window_structs) == 1
        else F.explode(F.array(*window_structs))
    )
    windows = (
        texts.select("*", positions)
        .withColumn("window", window_col)
        .select("*", "window.*")
    )
    return windows.filter(
        F.col("position") + F.col("width") <= F.size("template")
    ).drop("window")


def _slice_to_window(windows: DataFrame) -> DataFrame:
    """Slice the ``words`` and ``template`` arrays to each row's window."""
    start = F.col("position") + 1
    width = F.col("width")
    slices = {name: F.slice(name, start, width) for name in ("words", "template")}
    return windows.withColumns(slices)


def _add_slot_hashes(windows: DataFrame) -> DataFrame:
    """Add hashes of each window's exact values (``filling``) and slot equalities (``pattern``).

    Also adds ``literals``, the number of tokens that are not slots.
    """
    slots_sql = "filter(zip_with(template, words, (t, w) -> concat(t, w)), s -> startswith(s, '<'))"
    pattern_sql = "xxhash64(transform(slots, slot -> array_position(slots, slot)))"
    derived_columns = {
        "filling": F.xxhash64("template_hash", "words"),
        "pattern": F.expr(pattern_sql),
        "literals": F.col("width") - F.size("slots"),
    }
    windows = windows.withColumn("slots", F.expr(slots_sql)).withColumns(
        derived_columns
    )
    return windows.drop("slots", "words", "template")
