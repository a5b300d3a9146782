"""Benchmark decontamination that also catches questions with other numbers, names or units.

Texts become templates, in which those three kinds of word are typed placeholders. Windows of the
documents' templates are hash-joined with those of the benchmark. The windows that line up at one
place in a document are an occurrence of the item, and it counts if its slots are consistent: one
value of the item is always replaced by one value, and two names never merge. Windows that agree
word for word count in any case, whatever their capitals and punctuation. Pronouns change with the
names, but not one for one ("her" is "him" or "his"), so they are placeholders that go unchecked.

Only built-in functions are used. Windows first pass a broadcast bit filter of fixed size, so only
those that are likely to match leave the task that reads them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    broadcast_if_small,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.storage import materialize

# A word, a number with its separators, or the sign of a currency or another unit.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"

# English numbers in words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of money, length, mass, volume, time and speed, and shares and degrees.
UNITS = """
    $ € £ ¥ dollar dollars euro euros pound pounds yen cent cents
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    metre metres kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph % percent ° degree degrees
""".split()

# English pronouns that depend on who is named.
PRONOUNS = "he she him her his hers himself herself".split()

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# The filter has at most this many 64-bit cells, which bounds its broadcast.
_FILTER_CELLS = 2**20


@dataclass(frozen=True)
class MatchConfig:
    """What counts as a leak.

    Windows have ``window`` tokens; a shorter item is one window, and one of fewer than
    ``least_item`` tokens is too short to tell. An occurrence with other values needs
    ``least_fixed`` ordinary words in all its windows together, or any list of names or figures
    would be one. A document leaks an item if matching windows cover ``enough_tokens`` of the item's
    tokens or ``enough_share`` of them.
    """

    window: int = 8
    least_item: int = 4
    least_fixed: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.5


def _mask_token(token: Column, word: Column) -> Column:
    mixed_case = (token != word) & (token != F.upper(token))
    listed = (
        F.when(word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(PRONOUNS), PRONOUN)
        .when(mixed_case, NAME)
        .otherwise(UNIT)
    )
    return (
        F.when(word.isin(NUMBER_WORDS + UNITS + PRONOUNS), listed)
        # Of the remaining tokens, only those that start with a digit sort before a colon.
        .when(word < ":", NUMBER)
        .when(mixed_case, NAME)
        .otherwise(word)
    )


def build_templates(rows: DataFrame, key: Column) -> DataFrame:
    """The ``key``, the lower-case ``words`` and the equally long ``template`` of each ``text``.

    A name is any word in mixed case. That includes the first of a sentence, which may well be one.
    """
    tokens = rows.select(
        key, F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0).alias("tokens")
    )
    words = tokens.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return words.withColumn(
        "template", F.zip_with("tokens", "words", _mask_token)
    ).drop("tokens")


def _window_hash(tokens: str, width: int) -> Column:
    return F.xxhash64(*(F.get(tokens, F.col("at") + step) for step in range(width)))


def _explode_window_starts(last: Column) -> Column:
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def _is_literal_token(kind: Column) -> Column:
    return ~kind.isin(NUMBER, NAME, UNIT, PRONOUN)


def _build_item_windows(benchmark: DataFrame, rules: MatchConfig) -> DataFrame:
    """Each window of each distinct item, under the hash of its words and that of its template.

    A ``telling`` window has enough ordinary words by itself, and a ``bare`` template has none.
    """
    items = build_templates(benchmark, F.col("item_id")).groupBy("words", "template")
    items = items.agg(F.min("item_id").alias("item_id")).withColumns(
        {
            "item": F.xxhash64("words", "template"),
            "item_tokens": F.size("words"),
            "item_fixed": F.size(F.filter("template", _is_literal_token)),
            "width": F.least(F.size("words"), F.lit(rules.window)),
        }
    )
    placed = items.filter(F.col("item_tokens") >= rules.least_item).withColumn(
        "item_at", _explode_window_starts(F.col("item_tokens") - F.col("width"))
    )
    windows = placed.withColumns(
        {
            "item_words": F.slice("words", F.col("item_at") + 1, "width"),
            "kinds": F.slice("template", F.col("item_at") + 1, "width"),
        }
    ).drop("words", "template")
    fixed = F.size(F.filter("kinds", _is_literal_token))
    literal = F.xxhash64("item_words")
    loose = F.when(
        F.col("item_fixed") >= rules.least_fixed, F.xxhash64("kinds")
    ).otherwise(literal)
    hashed = windows.withColumn(
        "hash", F.explode(F.array_distinct(F.array(literal, loose)))
    )
    telling = fixed >= rules.least_fixed
    bare = ~telling & (fixed == 0) & (F.col("hash") != literal)
    return hashed.withColumns({"telling": telling, "bare": bare}).drop("item_fixed")


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, rules: MatchConfig
) -> DataFrame:
    """The item windows that each document holds, with the document's words at that place."""
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        rules.window
    ]
    hashes = [
        _window_hash(tokens, width)
        for width in widths
        for tokens in ("words", "template")
    ]
    texts = build_templates(docs, row_key(F.col("doc_id"), F.col("text")).alias("doc"))
    places = texts.withColumn(
        "at", _explode_window_starts(F.size("words") - min(widths))
    )
    probes = places.withColumn("hash", F.explode(F.array(*hashes)))

    cell = F.pmod(F.shiftright("hash", 6), F.lit(_FILTER_CELLS))
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    cells = windows.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    is_set = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bit) != 0)
    likely = probes.join(F.broadcast(cells), is_set).select(
        "doc",
        "at",
        "hash",
        F.slice("words", F.col("at") + 1, rules.window).alias("doc_words"),
    )
    likely = materialize(likely, "likely-windows")
    anchors = skew_safe_lookup(
        likely, windows.filter(~F.col("bare")), ["hash"], spread_by="doc"
    )
    anchors = anchors.withColumn("shift", F.col("at") - F.col("item_at"))

    # Bare templates fit everywhere in a table of figures, but count only in line with other
    # windows. Looking for them just there avoids pairing each of them with each such place.
    begun = anchors.select("doc", "item", "shift").distinct()
    wanted = skew_safe_lookup(begun, windows.filter("bare"), ["item"], spread_by="doc")
    wanted = wanted.withColumn("at", F.col("shift") + F.col("item_at"))
    return anchors.unionByName(wanted.join(likely, ["doc", "at", "hash"]))


def _count_distinct_slots(slots: Column, *fields: str) -> Column:
    values = F.transform(
        slots, lambda slot: F.array(*(slot[field] for field in fields))
    )
    return F.size(F.array_distinct(values))


def _has_consistent_substitutions(slots: Column) -> Column:
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    one_value_each = _count_distinct_slots(slots, "kind", "was") == F.size(slots)
    return one_value_each & (_count_distinct_slots(names, "now") == F.size(names))


def _coverage_struct(covered: str, slots: Column) -> Column:
    changed = F.exists(slots, lambda slot: slot["was"] != slot["now"])
    return F.struct(F.col(covered).alias("covered"), changed.alias("changed"))


def _aggregate_occurrences(matches: DataFrame, rules: MatchConfig) -> DataFrame:
    """The item positions that each occurrence covers. All lists are bounded by the item's size.

    If it does not count as a whole, its firm windows may: those that are telling or word for word.
    """
    step = F.col("step")
    tokens = matches.withColumn(
        "step", _explode_window_starts(F.col("width") - 1)
    ).withColumns(
        {
            "position": F.col("item_at") + step,
            "literal": F.slice("doc_words", 1, "width") == F.col("item_words"),
            "kind": F.get("kinds", step),
            "was": F.get("item_words", step),
            "now": F.get("doc_words", step),
        }
    )
    slot = F.when(
        F.col("kind").isin(NUMBER, NAME, UNIT), F.struct("kind", "was", "now")
    )
    position = F.col("position")
    is_firm = F.col("telling") | F.col("literal")
    found = tokens.groupBy("doc", "item", "item_id", "item_tokens", "shift").agg(
        F.collect_set(position).alias("matched"),
        F.collect_set(F.when(_is_literal_token(F.col("kind")), position)).alias(
            "fixed"
        ),
        F.collect_set(F.when(is_firm, position)).alias("firm"),
        F.collect_set(F.when(F.col("literal"), position)).alias("verbatim"),
        F.collect_set(slot).alias("slots"),
        F.collect_set(F.when(is_firm, slot)).alias("firm_slots"),
    )
    slots = F.col("slots")
    firm_slots = F.col("firm_slots")
    counts_whole = (
        F.size("fixed") >= rules.least_fixed
    ) & _has_consistent_substitutions(slots)
    reading = (
        F.when(counts_whole, _coverage_struct("matched", slots))
        .when(
            _has_consistent_substitutions(firm_slots),
            _coverage_struct("firm", firm_slots),
        )
        .otherwise(
            F.struct(F.col("verbatim").alias("covered"), F.lit(False).alias("changed"))
        )
    )
    return with_struct_fields(found, reading)


def _find_worst_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig
) -> DataFrame:
    """The key of each leaking document, and a struct that describes its worst leak."""
    windows = materialize(_build_item_windows(benchmark, rules), "benchmark-windows")
    occurrences = _aggregate_occurrences(
        _find_window_matches(docs, windows, rules), rules
    )
    covered = occurrences.withColumn("place", F.explode("covered"))
    per_item = covered.groupBy("doc", "item", "item_id", "item_tokens").agg(
        F.size(F.collect_set("place")).alias("tokens"),
        F.max("changed").alias("reparameterised"),
    )
    leaks = per_item.withColumn(
        "coverage", F.col("tokens") / F.col("item_tokens")
    ).filter(
        (F.col("tokens") >= rules.enough_tokens)
        | (F.col("coverage") >= rules.enough_share)
    )
    worst = F.min(
        F.struct(-F.col("coverage"), "reparameterised", "item_id", "coverage")
    )
    per_doc = leaks.groupBy("doc").agg(
        worst.alias("worst"), F.count("*").alias("n_items")
    )
    return per_doc.select("doc", F.col("worst").withField("n_items", F.col("n_items")))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Compare each whole ``text`` with a benchmark of ``item_id`` and ``text``.

    Every row gains ``contaminated`` and ``n_items``, the number of distinct items it leaks. For
    the item it covers best it gains ``item_id`` (else null), ``coverage`` (else 0) and whether it
    is ``reparameterised``. Ties go to an unchanged item and then to the least id, null first.

    Null and empty texts match nothing on either side, and an empty benchmark flags nothing. Ids
    may be null or repeated, as every row is judged by its own text. Input columns named like the
    new ones are replaced. No rows give no rows.
    """
    key = unique_column_name(docs, "doc")
    leak = unique_column_name(docs, "leak")
    findings = broadcast_if_small(
        _find_worst_leaks(docs, benchmark, rules).toDF(key, leak), "leaks"
    )
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    found = F.col(leak)
    verdict = F.struct(
        found.isNotNull().alias("contaminated"),
        F.coalesce(found["n_items"], F.lit(0)).alias("n_items"),
        found["item_id"].alias("item_id"),
        F.coalesce(found["coverage"], F.lit(0.0)).alias("coverage"),
        F.coalesce(found["reparameterised"], F.lit(False)).alias("reparameterised"),
    )
    return with_struct_fields(keyed.join(findings, key, "left"), verdict).drop(
        key, leak
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that ``flag_leaks`` finds clean, with their columns as they were."""
    key = unique_column_name(docs, "doc")
    leaking = _find_worst_leaks(docs, benchmark, rules).select(F.col("doc").alias(key))
    same_row = row_key(F.col("doc_id"), F.col("text")) == F.col(key)
    return docs.join(broadcast_if_small(leaking, "leaks"), same_row, "left_anti")
