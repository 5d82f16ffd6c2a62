"""Find benchmark questions in texts, also with other numbers, names or units.

A text becomes two templates.  In both, numbers and units of measure turn into
typed placeholders, and other words lose case and punctuation.  One keeps all
other words, so that a passage fits whatever its case; in the other, each run of
capitalised words is a placeholder for a name.  Windows of ``WINDOW`` template
words are hash-joined with those of the benchmark.  A question counts as found
if most of its windows occur in the text by either template, and at each
alignment a placeholder value of the question always stands for the same value
in the text: a re-parameterised question fits, a chance resemblance does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import stored, table, tidy

WINDOW = 5
LEAST_SHARE = 0.8
#: Bits of the filter that most windows of a text stop at; 4 MB, whatever the size of the benchmark.
FILTER_BITS = 1 << 25

#: Units of measure that count as such after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t oz lb lbs pound pounds ton tons "
    "ml cl l liter liters litre litres gallon gallons ms s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years km/h mph m/s cent cents dollar dollars euro euros percent degree degrees".split()
)

#: English numbers in words.  "One" is left out, as it mostly stands for no number.
SPELLED = frozenset(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|" + "|".join(map(re.escape, sorted(UNITS, key=len, reverse=True))) + ")?", re.I)
EDGE = re.compile(r"^[^\w$€£+-]+|[^\w%]+$")

LITERAL, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = range(4)
#: Added to the kind of a capitalised word.
CAPITAL = 4
PUNCTUATION = 7
#: Stands between texts, and texts are templated so many words at once.
BREAK, AT_ONCE = "\n", 200_000
KIND_BITS = np.uint64(7)
PLACEHOLDERS = np.array([0, *(xxhash.xxh64_intdigest(p) for p in ("<number>", "<name>", "<unit>"))], np.uint64)
FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(WINDOW)], np.uint64)


class Templates(dict):
    """Turns texts into template words; remembers the words it has met, each
    as a hash of its value with its kind in the lowest bits."""

    MOST_WORDS = 300_000

    def __missing__(self, word: str) -> int:
        core = word if word.isalnum() else EDGE.sub("", word)
        if not core:
            value = PUNCTUATION
        else:
            plain = core.lower()
            kind = (UNIT_SLOT if plain in UNITS else LITERAL) | (CAPITAL if core[0].isupper() else 0)
            if plain in SPELLED or (core[0] in "+-$€£0123456789" and NUMBER.fullmatch(core)):
                kind = NUMBER_SLOT
            value = xxhash.xxh64_intdigest(plain) & ~7 | kind
        self[word] = value
        return value

    def of(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
        """Values, kinds and places of the template words, without and with
        names.  Places count the words of all texts, with a break after each."""
        words = [word for text in texts for word in (*(text or "").split(), BREAK)]
        if len(self) > self.MOST_WORDS:
            self.clear()
        self[BREAK] = LITERAL
        values = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        values = values[values != PUNCTUATION]
        marks = (values & KIND_BITS).astype(np.int64)
        values &= ~KIND_BITS
        kinds = marks & ~CAPITAL
        after_number = np.concatenate([[False], kinds[:-1] == NUMBER_SLOT])
        kinds[(kinds == UNIT_SLOT) & ~after_number] = LITERAL
        places = np.arange(len(values) + 1)
        name = (marks >= CAPITAL) & (kinds != UNIT_SLOT)
        starts = np.flatnonzero(~(name & np.concatenate([[False], name[:-1]])))
        in_run = places[:-1] - np.repeat(starts, np.diff(starts, append=len(values)))
        runs = np.add.reduceat(values * (2 * in_run + 1).astype(np.uint64), starts) & ~KIND_BITS
        return (values, kinds, places), (runs, np.where(name, NAME_SLOT, kinds)[starts], np.append(starts, len(values)))


def window_hashes(values: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    n = max(len(values) - WINDOW + 1, 0)
    window = lambda x: sum(x[i : i + n] * FACTORS[i] for i in range(WINDOW))
    literal = kinds == LITERAL
    typed = window(np.where(literal, values, PLACEHOLDERS[kinds]))
    few = sum(literal[i : i + n].view(np.int8) for i in range(WINDOW)) < 2
    return np.where(few, window(values), typed) if few.any() else typed  # placeholders alone would fit anything


WINDOWS = "key long, names int, at int, first int, last int, n_windows int, window long, values array<array<long>>, kinds array<int>"


def template_windows(passes: np.ndarray | None):
    """Rows of (key, text) to their template windows, only those that the
    filter ``passes`` lets through if there is one.

    ``first`` to ``last`` are the windows of plain words inside a template
    window, and ``n_windows`` is their number in the text.  ``values`` has
    the words of each template word: a name can have several.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            keys, sizes = batch["key"].to_numpy(zero_copy_only=False), pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            part = np.cumsum(sizes) // (6 * AT_ONCE)
            for start, end in zip(*(np.flatnonzero(np.diff(part, **{side: -1})) + after for side, after in (("prepend", 0), ("append", 1)))):
                yield from found(templates.of(batch["text"].slice(start, end - start).to_pylist()), keys[start:end])

    def found(templated, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        words = templated[0][0].view(np.int64)
        breaks = np.flatnonzero(words == 0)
        for names, (values, kinds, places) in enumerate(templated):
            hashes = window_hashes(values, kinds) ^ np.uint64(names)
            at = np.arange(len(hashes))
            if passes is not None:
                bit = hashes & np.uint64(FILTER_BITS - 1)
                at = np.flatnonzero(passes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            text = np.searchsorted(breaks, places[at])
            inside = places[at + WINDOW] <= breaks[text]
            at, text = at[inside], text[inside]
            if len(at):
                begin = np.concatenate([[0], breaks[:-1] + 1])[text]
                window = at[:, None] + np.arange(WINDOW)
                said = [[words[places[i] : places[i + 1]].tolist() for i in one] for one in window]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(keys[text], pa.int64()),
                        "names": pa.array(np.full(len(at), names), pa.int32()),
                        "at": pa.array(at - np.searchsorted(places, begin), pa.int32()),
                        "first": pa.array(places[at] - begin, pa.int32()),
                        "last": pa.array(places[at + WINDOW] - WINDOW - begin, pa.int32()),
                        "n_windows": pa.array(breaks[text] - begin - WINDOW + 1, pa.int32()),
                        "window": hashes[at].view(np.int64),
                        "values": pa.array(said, pa.list_(pa.list_(pa.int64()))),
                        "kinds": pa.array(list(kinds[window].astype(np.int32)), pa.list_(pa.int32())),
                    }
                )

    return windows


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with the bit of every window set."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark's bitmaps number their bits from 1
    pieces = (
        windows.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    found = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for piece in pieces.toLocalIterator():
        start = (piece.piece - 1) * 4096
        found[start : start + 4096] = np.frombuffer(piece.bits, np.uint8)
    return found


def value_pairs(asked: Column, found: Column, at_end: Column) -> Column:
    """What the words of a placeholder stand for in the text: word by word, or
    as a whole, without the words in common, if a name has more or fewer words
    there.  A name with words only added or left out is still the same.  One
    ``at_end`` of the question may run into capitalised words around it, so
    then it is a value of its own."""
    pair = lambda a, b, at_end: F.struct(a.alias("asked"), b.alias("found"), at_end.alias("at_end"))
    each = F.transform(F.sequence(F.lit(0), F.size(asked) - 1), lambda i: pair(F.array(F.get(asked, i)), F.array(F.get(found, i)), F.lit(False)))
    only_asked, only_found = F.array_except(asked, found), F.array_except(found, asked)
    whole = F.filter(F.array(pair(only_asked, only_found, at_end)), lambda x: (F.size(x["asked"]) > 0) & (F.size(x["found"]) > 0))
    return F.when(F.size(asked) == F.size(found), each).otherwise(whole)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, share, changed) for every benchmark item found in a text:
    the share of the item's windows found, and how many of its values differ
    where most of them are.

    NULL texts hold nothing.  Items shorter than a window identify no text and
    are never found.  Rows that share a key are judged as one text; NULL keys
    are left out.
    """
    questions = stored(
        benchmark.select(F.col(item).cast("long").alias("key"), F.col(item_text).alias("text"))
        .where("key IS NOT NULL")
        .mapInArrow(template_windows(None), WINDOWS),
        "benchmark-windows",
    )
    passes = docs.sparkSession.sparkContext.broadcast(window_filter(questions))

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return template_windows(passes.value)(batches)

    found = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL").mapInArrow(tidy(filtered), WINDOWS)
    item_columns = ("key", "at", "first", "last", "n_windows", "values", "kinds")
    asked = questions.select("window", "names", *(F.col(c).alias(f"item_{c}") for c in item_columns))
    same = found.select("key", "names", "at", "first", "window", "values", "kinds").join(asked, ["window", "names"]).where("kinds = item_kinds")
    at_end = lambda i: ((F.col("item_at") == 0) & (i == 0)) | ((F.col("item_last") == F.col("item_n_windows") - 1) & (i == WINDOW - 1))
    slots = F.transform(
        F.arrays_zip("kinds", "item_values", "values"),
        lambda x, i: F.when(x["kinds"] != LITERAL, value_pairs(x["item_values"], x["values"], at_end(i))),
    )
    one_value_each = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: F.struct(x["asked"], x["at_end"]))))
    differ = F.filter("slots", lambda x: x["asked"] != x["found"])
    # What names stand for also decides on windows of plain words: those around an exchanged name still fit.
    by_words = F.struct(F.lit(0).alias("names"), (F.col("first") - F.col("item_first")).alias("shift"))
    by_names = F.struct(F.lit(1).alias("names"), (F.col("at") - F.col("item_at")).alias("shift"))
    alignments = F.when(F.col("names") == 1, F.array(by_words, by_names)).otherwise(F.array(by_words))
    aligned = (
        same.select("*", F.explode(alignments).alias("by"))
        .withColumn("slots", F.flatten(F.array_compact(slots)))
        .groupBy("key", "item_key", "item_n_windows", "by")
        .agg(F.collect_set(F.when(F.col("names") == F.col("by.names"), F.sequence("item_first", "item_last"))).alias("at"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
        .where(one_value_each)
        .select(
            *("key", "item_key", "item_n_windows", F.array_distinct(F.flatten("at")).alias("at")),
            F.size(F.array_distinct(F.transform(differ, lambda x: x["asked"]))).alias("changed"),
        )
    )
    return (
        aligned.select("key", "item_key", "item_n_windows", F.struct(F.size("at").alias("n"), (-F.col("changed")).alias("same")).alias("best"), F.explode("at").alias("at"))
        .groupBy("key", "item_key", "item_n_windows")
        .agg(F.count_distinct("at").alias("found"), (-F.max("best")["same"]).alias("changed"))
        .select(F.col("key").alias(key), F.col("item_key").alias(item), (F.col("found") / F.col("item_n_windows")).alias("share"), "changed")
        .where(F.col("share") >= LEAST_SHARE)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item."""
    leaks = stored(benchmark_leaks(docs, benchmark, key, text).select(F.col(key)).distinct(), "leaks")
    return docs.join(leaks, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
