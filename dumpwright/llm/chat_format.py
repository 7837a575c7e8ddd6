"""Write conversations as one training text each, and read them back.

Every turn is written as a mark for its role, its text and the mark ``</s>``.
Users have the mark ``[INST]``, assistants ``[/INST]``, systems ``[SYS]``; any
other role is written out between ``[ROLE]`` and ``[/ROLE]``. A mark that
occurs inside a text gets a backslash behind its first character, and one more
if it has some already, so that no text can pass for a turn and every text can
be read back exactly.

Texts are assembled by column: the lengths of all marks and texts of a batch
give their places in one buffer, which is filled by a scatter for each kind of
part. The buffer becomes the column of formatted texts as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE_MARKS = {"user": "[INST]", "assistant": "[/INST]", "system": "[SYS]"}
ROLE_OPEN, ROLE_CLOSE, END = "[ROLE]", "[/ROLE]", "</s>"
TRAINED = "assistant"

#: What follows the first character of a mark.
TAILS = r"/s>|/?INST\]|SYS\]|/?ROLE\]"

#: Bytes of formatted text assembled at once; a longer conversation is assembled alone.
BATCH_BYTES = 4_000_000
#: Longer texts are copied one by one, so that the scatter's indices stay small.
LONG_TEXT = 10_000

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({TAILS})", r"\1\\\2\3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={TAILS})", "$1$2")


def parts_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of an array of strings, and where each string starts and how long it is."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at[:-1], np.diff(at)


def scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy ranges of ``data`` to their places in ``out``."""
    long = lengths > LONG_TEXT
    for place, start, n in zip(places[long], starts[long], lengths[long]):
        out[place:place + n] = data[start:start + n]
    places, starts, lengths = places[~long], starts[~long], lengths[~long]
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places, lengths) + inside] = data[np.repeat(starts, lengths) + inside]


def assemble(roles: pa.Array, texts: pa.Array, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted texts and loss spans of conversations, whose turns end at ``ends`` in ``roles`` and ``texts``."""
    names = pc.fill_null(roles, "").dictionary_encode()
    other = escaped(names.dictionary).to_pylist()
    marks = pa.array([ROLE_MARKS.get(name, ROLE_OPEN + safe + ROLE_CLOSE)
                      for name, safe in zip(names.dictionary.to_pylist(), other)], pa.string())
    kind = names.indices.to_numpy()
    texts = escaped(pc.fill_null(texts, ""))
    mark_data, mark_starts, mark_lengths = parts_of(marks)
    text_data, text_starts, text_lengths = parts_of(texts)
    end = np.frombuffer(END.encode(), np.uint8)
    turn_ends = np.cumsum(mark_lengths[kind] + text_lengths + len(end))
    starts = turn_ends - text_lengths - len(end)
    out = np.empty(turn_ends[-1] if len(turn_ends) else 0, np.uint8)
    scatter(out, starts - mark_lengths[kind], mark_data, mark_starts[kind], mark_lengths[kind])
    scatter(out, starts, text_data, text_starts, text_lengths)
    out[(turn_ends - len(end))[:, None] + np.arange(len(end))] = end
    bounds = np.append(0, turn_ends)[np.append(0, ends)]
    formatted = pa.StringArray.from_buffers(len(ends), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))
    # The same sums over characters instead of bytes give the spans to train on.
    mark_chars, text_chars = (pc.utf8_length(x).to_numpy().astype(np.int64) for x in (marks, texts))
    char_ends = np.cumsum(mark_chars[kind] + text_chars + len(END))
    before = np.repeat(np.append(0, char_ends)[np.append(0, ends[:-1])], np.diff(ends, prepend=0))
    stop = char_ends - len(END) - before
    trained = np.array([name == TRAINED for name in names.dictionary.to_pylist()])[kind]
    spans = pa.StructArray.from_arrays([pa.array((stop - text_chars)[trained]), pa.array(stop[trained])], ["start", "end"])
    counts = np.append(0, np.cumsum(trained))[np.append(0, ends)]
    return formatted, pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


def format_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, formatted, loss`` of each conversation in ``turns`` (``key, turn, role, text``).

    Turns are taken in order, those without a number first and those with one
    number by role and text. Null roles and texts are empty. ``loss`` lists
    the spans of the assistants' texts in ``formatted``, in characters.
    Further columns are left out.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    chats = turns.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = T.StructType([chats.schema[key], T.StructField("formatted", T.StringType()), T.StructField("loss", SPANS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, roles, texts = batch.column(1).flatten().flatten()
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[ends - 1]
            cuts = np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(ends)]):
                first, last = ends[low - 1] if low else 0, ends[high - 1]
                made = assemble(roles[first:last], texts[first:last], ends[low:high] - first)
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], *made], names=schema.names)

    return chats.mapInArrow(run, schema)


def read_chats(chats: DataFrame) -> DataFrame:
    """Add the ``turns`` (``role, text``) written in ``formatted``, and ``trained``, all text under ``loss``."""
    marks = "|".join(rf"\Q{m}\E" for m in ROLE_MARKS.values())
    pattern = rf"(?s)({marks}|\Q{ROLE_OPEN}\E.*?\Q{ROLE_CLOSE}\E)(.*?)\Q{END}\E"
    found = [F.regexp_extract_all("formatted", F.lit(pattern), F.lit(i)) for i in (1, 2)]
    names = F.create_map(*[F.lit(x) for name, mark in ROLE_MARKS.items() for x in (mark, name)])
    size = len(ROLE_OPEN) + len(ROLE_CLOSE)
    spelled = lambda mark: unescaped(F.substring(mark, len(ROLE_OPEN) + 1, F.length(mark) - size))
    turns = F.zip_with(*found, lambda mark, text: F.struct(
        F.coalesce(F.try_element_at(names, mark), spelled(mark)).alias("role"), unescaped(text).alias("text")))
    spans = F.transform("loss", lambda s: unescaped(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.withColumn("turns", turns).withColumn("trained", F.array_join(spans, ""))
