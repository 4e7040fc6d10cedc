"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Texts are normalised to *templates*: lowercase words without punctuation, with a typed placeholder
for each number, name and unit. Sliding windows over the templates are hashed and joined. A match
with different placeholder values counts if the substitutions are consistent, e.g. every "Tom"
became "Maria". Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    initcap,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from trialframe.functions.basics import ColumnOrName, column, make_struct
from trialframe.llm.tasks import text_or_empty, unique_column_name, with_struct_fields

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of money, length, area, mass, volume, time, speed, temperature, energy and data.
UNITS = """
    $ € £ ¥ % ° percent usd eur gbp dollar dollars euro euros cent cents yen
    mm cm km ft yd inch inches foot feet yard yards mile miles meter meters metre metres
    centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres
    acre acres hectare hectares
    mg kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit kelvin
    joule joules calorie calories watt watts kwh volt volts
    kb mb gb tb byte bytes
""".split()

# Shorter items produce too many false positives to indicate contamination.
MIN_ITEM_WORDS = 5

_WORD_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*+|[\p{Sc}%°]"
# Maximum size, in 64-bit words, of the bitmap filter built from the benchmark windows.
_BITMAP_WORDS = 1 << 21
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) leaked into it.

    An item has leaked if matching windows cover at least ``min_words`` of its words, or all words
    of a shorter item. A window matches if its words are equal, or if its template is equal and at
    least ``min_consistency`` of the substitutions in that passage are one-to-one. Windows that are
    mostly placeholders, and items shorter than ``window``, must match word for word.

    The output columns are ``doc_id``, ``text_hash`` (to distinguish rows with duplicate or null
    ids), ``item_id``, ``item_words``, ``matched_words`` and ``reparameterised``. Null and empty
    texts, and items under :data:`MIN_ITEM_WORDS` words, never match. Duplicate rows count once.
    The result is empty if either input is empty.
    """
    if window < MIN_ITEM_WORDS:
        raise ValueError(f"window must be at least {MIN_ITEM_WORDS}, not {window}")
    item_windows = _build_benchmark_windows(benchmark, window)
    widths = sorted(
        width for (width,) in item_windows.select("width").distinct().collect()
    ) or [window]

    tokenized = docs.select(
        *_row_key(id_column, text_column), _tokenize(text_column).alias("words")
    )
    doc_windows = _explode_windows(
        _with_template(tokenized).withColumn("width", explode(lit(widths)))
    )
    candidates = _with_join_key(
        _prefilter_windows(doc_windows, item_windows), window
    ).select(
        *_ROW_KEY_COLUMNS,
        "key",
        col("position").alias("doc_position"),
        col("words").alias("doc_words"),
    )
    aligned = _align_matches(
        candidates.join(_with_join_key(item_windows, window), "key"), min_consistency
    )
    leaks = aligned.groupBy(*_ROW_KEY_COLUMNS, "item_id", "item_words").agg(
        size(collect_set("word_no")).alias("matched_words"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return leaks.where(col("matched_words") >= least("item_words", lit(min_words)))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Add columns that summarise the :func:`find_leaks` results for each row.

    The columns are ``contaminated``, ``n_leaked_items``, ``matched_words`` (the maximum over all
    leaked items) and ``reparameterised`` (true if any leaked item was). They are never null.
    """
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **options
    )
    summary = make_struct(
        contaminated=True,
        n_leaked_items=count("*"),
        matched_words=F.max("matched_words"),
        reparameterised=bool_or("reparameterised"),
    )
    default_summary = make_struct(
        contaminated=False, n_leaked_items=0, matched_words=0, reparameterised=False
    )
    temp_column = unique_column_name(docs)
    summaries = (
        leaks.groupBy(*_ROW_KEY_COLUMNS)
        .agg(summary.alias("summary"))
        .select(struct("*").alias(temp_column))
    )
    joined = docs.join(
        summaries, _row_join_condition(col(temp_column), id_column, text_column), "left"
    )
    return with_struct_fields(
        joined, coalesce(col(temp_column)["summary"], default_summary)
    ).drop(temp_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **options
    )
    temp_column = unique_column_name(docs)
    leak_keys = leaks.select(struct(*_ROW_KEY_COLUMNS).alias(temp_column))
    return docs.join(
        leak_keys,
        _row_join_condition(col(temp_column), id_column, text_column),
        "left_anti",
    )


def template_word(word: Column) -> Column:
    """Return the word's placeholder, or else the lowercased word. Capitalised words count as names."""
    lower = F.lower(word)
    return (
        when(lower.isin(UNITS), UNIT)
        .when(~word.rlike(r"^(?:\p{N}|\p{Lu}\p{Ll})"), lower)
        .when(word.rlike(r"^\p{N}"), NUMBER)
        .otherwise(NAME)
    )


def _row_key(id_column: str, text_column: str) -> list[Column]:
    return [
        column(id_column).alias("doc_id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    ]


def _row_join_condition(leak: Column, id_column: str, text_column: str) -> Column:
    doc_id, text_hash = _row_key(id_column, text_column)
    return leak["doc_id"].eqNullSafe(doc_id) & (leak["text_hash"] == text_hash)


def _tokenize(text: ColumnOrName) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)


def _with_template(df: DataFrame) -> DataFrame:
    return df.withColumn("template", transform("words", template_word))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build item windows in original, lower and title case, as name detection is case-sensitive."""
    text = text_or_empty("text")
    title_case = initcap(array_join(_tokenize(text), " "))
    case_variants = benchmark.select(
        "item_id", explode(array(text, F.lower(text), title_case))
    )
    items = case_variants.select("item_id", _tokenize("col").alias("words")).distinct()
    size_columns = {
        "item_words": size("words"),
        "width": least(size("words"), lit(window)),
    }
    templated = _with_template(
        items.where(size("words") >= MIN_ITEM_WORDS)
    ).withColumns(size_columns)
    return _explode_windows(templated)


def _explode_windows(df: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` words, with its 1-based ``position``."""
    last_start = size("template") - col("width") + 1
    exploded = df.withColumn(
        "position", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    return exploded.withColumn(
        "shape", xxhash64(F.slice("template", "position", "width"))
    )


def _prefilter_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Use a fixed-size bitmap filter to drop windows that cannot match, before the shuffle."""
    bucket = shiftright("shape", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("cell")
    bit_mask = expr("shiftleft(1L, int(shape & 63))")
    bitmap = item_windows.groupBy(bucket).agg(bit_or(bit_mask).alias("bits"))
    probed = doc_windows.withColumn("cell", bucket).join(broadcast(bitmap), "cell")
    return probed.where(col("bits").bitwiseAND(bit_mask) != 0)


def _with_join_key(windows: DataFrame, window: int) -> DataFrame:
    """Slice each window and key it by template hash, or by word hash if the template is too generic."""
    array_columns = ("template", "words")
    slices = make_struct(
        **{name: F.slice(name, "position", "width") for name in array_columns}
    )
    # Rows are buffered before the first higher-order function runs. Without a generator in between,
    # slicing would happen after buffering, and each window would hold a copy of its full text.
    sliced = windows.select(
        *windows.drop(*array_columns).columns, inline(array(slices))
    )
    sliced = sliced.withColumn("words", transform("words", lambda word: F.lower(word)))
    n_placeholders = size(F.filter("template", _is_placeholder))
    is_selective = (col("width") == window) & (2 * n_placeholders <= window)
    return sliced.withColumn(
        "key", when(is_selective, col("shape")).otherwise(xxhash64("words"))
    )


def _align_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Return one row per matched item word for each alignment of a document with an item."""
    pairs = when(
        col("key") == col("shape"), arrays_zip("template", "words", "doc_words")
    )
    word_positions = sequence("position", col("position") + col("width") - 1)
    offset = (col("doc_position") - col("position")).alias("shift")
    # An alignment has at most one window per word and case variant of the item.
    aligned = matches.groupBy(*_ROW_KEY_COLUMNS, "item_id", "item_words", offset).agg(
        _collect_union(
            F.filter(pairs, lambda pair: _is_placeholder(pair["template"]))
        ).alias("slots"),
        _collect_union(word_positions).alias("by_template"),
        _collect_union(when(col("words") == col("doc_words"), word_positions)).alias(
            "verbatim"
        ),
    )
    n_item_values, n_doc_values = (
        size(array_distinct(f"slots.{side}")) for side in ("words", "doc_words")
    )
    is_consistent = least(n_item_values, n_doc_values) >= min_consistency * size(
        "slots"
    )
    matched_positions = when(is_consistent, col("by_template")).otherwise(
        col("verbatim")
    )
    return aligned.select(
        *_ROW_KEY_COLUMNS,
        "item_id",
        "item_words",
        (size(matched_positions) > size("verbatim")).alias("reparameterised"),
        explode(matched_positions).alias("word_no"),
    )


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)
