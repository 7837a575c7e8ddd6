"""Find and mask personal data: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and check. They seed a search for identifiers of unknown form. Words
with four or more digits are candidates. A context is the two words before a
candidate or a found entity. The confidence of a context is the share of its
occurrences in the whole corpus, before whatever word, that an identifier
follows. An identifier counts as certain if it was found by pattern, else as
much as the best context it occurs in. Both are worked out in turn for a few
rounds. Candidates that follow a context of high confidence are reported as
kind ``other``.

Positions are code points, the end is exclusive. A null text is empty. Rows
with equal key and text get equal spans; a null key equals a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpwright.llm.common import staged
from dumpwright.llm.quality_rules import let

SPACE = r"\x20\x09-\x0D"
MAIL = "A-Za-z0-9._%+-"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: What each kind looks like. A match starts where a run of its characters starts or where the last match ended
#: (\G): a later start in the same run could not match either, and trying it would take quadratic time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{MAIL}]))[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = rf"(?<![^{SPACE}])[^0-9{SPACE}]*+[0-9][^{SPACE}]*+"
#: The sieve for word pairs has two to this power of 64-bit words.
SIEVE_BITS = 16
SPAN = "array<struct<start:int,end:int,before:string,value:string,word:int,last:int>>"
#: Long hexadecimal numbers are keys or hashes: certain identifiers wherever a context leads to them.
SECRET = "(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"
#: Matches handled together.
BLOCK = 100


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


CHECKS = {
    "email": lambda m: m.isNotNull(),
    "ip": lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda m: F.length(m).between(16, 40) & let(digits(m), lambda d: F.when(
        F.length(d).between(16, 19), luhn(d)).otherwise(False)),
    "phone": lambda m: F.length(digits(m)).between(8, 15),
    "other": lambda m: F.length(digits(m)) >= 4,
}


def blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items: adding to a short array or text many times stays cheap."""
    return let(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
                                               lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK))))


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern that pass the kind's check, with their positions and the two words before them.

    The texts before and in each match give the positions: characters and
    runs of white space are counted. As no match starts or ends with white
    space, the number of runs before it is also the place of its first word
    among all words.
    """
    none = F.array().cast(SPAN)
    runs = lambda piece: F.regexp_count(piece, F.lit(f"[{SPACE}]+"))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def measured(found: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))
        return F.transform(F.filter(pieces, lambda p: p["match"].isNotNull()), lambda p: F.struct(
            p["match"].alias("match"), F.length(p["before"]).alias("skip"), F.length(p["match"]).alias("size"),
            runs(p["before"]).alias("skip_words"), runs(p["match"]).alias("words")))

    def ends(parts: Column) -> Column:
        """Characters and words before each block."""
        total = lambda part, *names: F.aggregate(part, F.lit(0), lambda n, p: n + sum(p[c] for c in names))
        return F.aggregate(parts, F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("word"))), lambda a, part: let(
            F.element_at(a, -1), lambda last: F.concat(a, F.array(F.struct(
                (last["at"] + total(part, "skip", "size")).alias("at"),
                (last["word"] + total(part, "skip_words", "words")).alias("word"))))))

    def placed(part: Column, base: Column, words: Column) -> Column:
        def add(a: Column, p: Column) -> Column:
            start, word = a["at"] + p["skip"], a["word"] + p["skip_words"]
            before = F.concat_ws(" ", F.get(words, word - 2), F.get(words, word - 1))
            one = F.struct(start.alias("start"), (start + p["size"]).alias("end"),
                           F.when((word > 1) & (F.get(words, word - 2) != ""), F.lower(before)).otherwise("").alias("before"),
                           p["match"].alias("value"), word.alias("word"), (word + p["words"]).alias("last"))
            return F.struct((start + p["size"]).alias("at"), (word + p["words"]).alias("word"), F.when(
                CHECKS[kind](p["match"]), F.concat(a["found"], F.array(one))).otherwise(a["found"]).alias("found"))

        return F.aggregate(part, F.struct(base["at"], base["word"], none.alias("found")), add, lambda a: a["found"])

    return let(matches, lambda m: F.when(F.size(m) == 0, none).otherwise(
        let(blocks(measured(m)), lambda parts: let(F.split(text, f"[{SPACE}]+"), lambda words: F.flatten(F.zip_with(
            parts, F.slice(ends(parts), F.lit(1), F.size(parts)), lambda part, base: placed(part, base, words)))))))


def sieve(hashes: DataFrame) -> Column:
    """Whether the column ``h`` may be among the given hashes; a few others pass too.

    The hashes set bits in an array of fixed size, which every task holds.
    """
    words = hashes.groupBy(F.shiftrightunsigned("h", 64 - SIEVE_BITS).alias("id")).agg(
        F.expr("bit_or(shiftleft(1L, cast(h & 63 as int)))").alias("bits"))
    every = hashes.sparkSession.range(2**SIEVE_BITS).join(words, "id", "left").select(
        "id", F.coalesce("bits", F.lit(0)).alias("bits"))
    bits = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda w: w["bits"])).scalar()
    word = F.get(bits, F.shiftrightunsigned("h", 64 - SIEVE_BITS).cast("int"))
    return F.expr("shiftleft(1L, cast(h & 63 as int))").bitwiseAND(word) != 0


def context_totals(docs: DataFrame, contexts: DataFrame, text: str) -> DataFrame:
    """How often each given context occurs in the corpus before any word: ``context, total``.

    Each partition drops most other word pairs and sums the rest before the join.
    """
    def pairs(w: Column) -> Column:
        return F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                          F.slice(w, 2, F.greatest(F.size(w) - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    words = F.filter(F.split(F.lower(text), rf"[{SPACE}]+"), lambda w: w != "")
    wanted = staged(contexts.select("context", F.xxhash64(F.split("context", " ")[0], F.split("context", " ")[1])
                                    .alias("h")), "pii-wanted")
    sums = docs.select(F.explode(let(words, pairs)).alias("h")).where(sieve(wanted)).groupBy("h").agg(
        F.count("*").alias("total"))
    return sums.join(wanted, "h").select("context", "total")


def trusted_contexts(docs: DataFrame, seen: DataFrame, text: str, support: int, confidence: float,
                     rounds: int) -> DataFrame:
    """Contexts that an identifier follows with at least the given confidence.

    ``seen`` holds ``context, value, seed``. A context is trusted only while
    ``support`` different identifiers follow it: seeds, or values that reached
    the confidence in an earlier round.
    """
    edges = staged(seen.where("context != ''").groupBy("context", "value").agg(
        F.count("*").alias("n"), F.max("seed").alias("seed")), "pii-edges")
    wanted = edges.groupBy("context").count().where(F.col("count") >= support).select("context")
    totals = staged(context_totals(docs, wanted, text), "pii-totals")
    edges = staged(edges.join(totals, "context"), "pii-graph")
    scores = edges.select("context", "value", "n", "total", F.col("seed").cast("double").alias("score"))

    def trust(scores: DataFrame) -> DataFrame:
        known = F.sum((F.col("score") >= confidence).cast("int"))
        return scores.groupBy("context").agg(F.when(
            known >= support, F.sum(F.col("n") * F.col("score")) / F.first("total")).otherwise(0.0).alias("trust"))

    for _ in range(rounds):
        best = edges.join(trust(scores), "context").groupBy("value").agg(
            F.greatest(F.max("trust"), F.max("seed").cast("double")).alias("score"))
        scores = staged(edges.select("context", "value", "n", "total").join(best, "value"), "pii-scores")
    return trust(scores).where(F.col("trust") >= confidence).select("context")


def find(docs: DataFrame, text: str = "text", key: str = "doc_id", support: int = 3, confidence: float = 0.6,
         rounds: int = 3) -> DataFrame:
    """``key, text_hash`` and an array of spans for each kind and for ``other``, one row for each row of ``docs``."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(key, F.xxhash64(body).alias("text_hash"),
                        *[spans(body, kind, pattern).alias(kind) for kind, pattern in PATTERNS.items()],
                        spans(body, "other", CANDIDATE).alias("candidates"))
    found = staged(found, "pii-spans")
    entities = found.select(key, "text_hash", F.explode(F.concat(*PATTERNS)).alias("s"))
    seeds = entities.select("s", F.lit(1).alias("seed"))
    # A word that an entity was found in is no candidate.
    taken = entities.select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"),
                            F.explode(F.sequence("s.word", "s.last")).alias("_word"))
    others = staged(found.select(key, "text_hash", F.explode("candidates").alias("s")).join(
        taken, F.col(key).eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")) & (F.col("s.word") == F.col("_word")),
        "left_anti"), "pii-others")
    seen = seeds.unionByName(others.select("s", F.col("s.value").rlike(SECRET).cast("int").alias("seed")))
    trusted = staged(trusted_contexts(docs, seen.selectExpr("s.before context", "s.value", "seed"), text, support,
                                      confidence, rounds), "pii-trusted")
    more = (others.join(trusted, F.col("s.before") == F.col("context")).groupBy(key, "text_hash")
            .agg(F.array_sort(F.collect_set("s")).alias("other")))
    more = staged(more.select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), "other"), "pii-found")
    return (found.drop("candidates").join(more, F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("text_hash") == F.col("_hash")), "left").drop("_key", "_hash")
            .withColumn("other", F.coalesce("other", F.array().cast(SPAN))))


def mask(docs: DataFrame, text: str = "text", key: str = "doc_id", **search) -> DataFrame:
    """``docs`` with every span in the text replaced by its kind in angle brackets. Of overlapping spans the first stays."""
    kinds = [*PATTERNS, "other"]
    tagged = F.array_sort(F.concat(*[F.expr(
        f"transform({kind}, s -> named_struct('start', s.start, 'end', s.end, 'tag', '<{kind}>'))") for kind in kinds]))
    marks = (find(docs, text, key, **search).select(F.col(key).alias("_key"), "text_hash", tagged.alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_key", "text_hash"]))

    def cut(a: Column, s: Column) -> Column:
        kept = F.substr(a["text"], a["at"] + 1, s["start"] - a["from"] - a["at"])
        return F.when(s["start"] < a["from"] + a["at"], a).otherwise(F.struct(
            a["text"], a["from"], (s["end"] - a["from"]).alias("at"), F.concat(a["out"], kept, s["tag"]).alias("out")))

    def masked_to_last(part: Column, start: Column) -> Column:
        """The masked text from ``start`` to the end of the last span of a block, and that end."""
        reach = F.array_max(F.transform(part, lambda s: s["end"]))
        state = F.struct(F.substr(F.col(text), start + 1, F.greatest(reach - start, F.lit(0))).alias("text"),
                         start.alias("from"), F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(part, state, cut, lambda a: F.struct((a["from"] + a["at"]).alias("at"), a["out"].alias("out")))

    masked = F.aggregate(
        blocks(F.col("_spans")), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, part: let(masked_to_last(part, a["at"]), lambda m: F.struct(
            m["at"].alias("at"), F.concat(a["out"], F.array(m["out"])).alias("out"))),
        lambda a: F.concat(F.array_join(a["out"], ""), F.substr(F.col(text), a["at"] + 1)))
    joined = docs.join(staged(marks, "pii-marks"), F.col(key).eqNullSafe(F.col("_key")) & (
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("text_hash")), "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked)).select(docs.columns)
