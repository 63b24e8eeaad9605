r"""Line-first quality rules for web text, as SQL functions only.

Every line is judged: its punctuation, together with the lines it was wrapped
with, whether it is a navigation bar, whether it is boilerplate. Lines that fail are removed, and a document that
loses too much of its text is rejected. Statistics of the whole text, such as
repeated lines and word triples, come first and reject on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import let

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Sentence marks of all scripts. Thai and Lao have none: there, a space ends a sentence.
#: ASCII comes first, since a search through the long class is slow.
SENTENCE_MARK = (
    r"[.!?]|(?![\x00-\x7F])[…\u037E\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0F0D\u0F0E\u104A\u104B\u1362\u1367\u1368"
    r"\u166E\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049"
    r"\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFF01\uFF0E\uFF1F\uFF61\p{IsThai}\p{IsLao}]"
)
#: The longest line that counts as wrapped by hand or by a mail program.
WIDEST = 120
#: Phrases that mark a line as boilerplate, in any case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign up", "subscribe to", "enable javascript", "skip to content", "powered by",
)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def repeated_triple_words(found: Column) -> Column:
    """How many of the words lie in a run of three that occurs again in the text.

    Runs are compared by 64-bit hash. Sorted by hash, then position, equal runs
    are neighbours; each repeated run then counts the words up to the next one.
    """

    def covered(triples: Column) -> Column:
        by_hash = F.array_sort(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            by_hash,
            lambda s: F.transform(
                F.filter(s, lambda x, i: (F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)))
                         | (F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))),
                lambda x: x["i"],
            ),
        )
        reach = let(
            F.array_sort(repeated),
            lambda p: F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
        )
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def triples_of(w: Column) -> Column:
        hashed = F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    return let(found, lambda w: let(
        triples_of(w),
        lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0).cast("bigint")).otherwise(covered(t)),
    ))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as one struct: words, code points in words,
    symbols, lines equal to an earlier line, and words in repeated triples."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        repeated_triple_words(w).alias("n_repeat_words"),
    ))


def wrapped_runs(lines: Column) -> Column:
    """``lines`` as an array of runs: lines that were one before they were wrapped.

    A line runs on into the next one if that one's first word would have made it
    longer than its neighbours, and none of them is longer than :data:`WIDEST`.
    """
    size = lambda i: F.coalesce(F.length(F.get(lines, i)), F.lit(0))
    narrow = lambda i: F.when(size(i) <= WIDEST, size(i)).otherwise(0)
    runs_on = lambda i: (size(i) <= WIDEST) & (size(i + 1) <= WIDEST) & (
        size(i) + 1 + F.length(F.substring_index(F.get(lines, i + 1), " ", 1)) > F.greatest(narrow(i - 1), narrow(i + 1))
    )
    starts = F.filter(F.transform(lines, lambda line, i: F.when((i == 0) | ~runs_on(i - 1), i)), lambda i: i.isNotNull())
    return let(starts, lambda s: F.transform(s, lambda at, k: F.slice(lines, at + 1, F.coalesce(F.get(s, k + 1), F.size(lines)) - at)))


def line_fault(line: Column, marked: Column, marks_per_word: float = 0.3) -> Column:
    """The first rule that a line fails, or null for a good line.

    ``punctuation``: a line of 10 or more words whose run is not ``marked``, that is,
    has no sentence mark anywhere, or more than ``marks_per_word`` marks that prose rarely has, one for free.
    ``navigation``: two or more menu separators, at least one per six words.
    ``boilerplate``: :data:`BOILERPLATE` phrases make up a quarter of the line or more.
    """
    n_words = F.regexp_count(line, F.lit(WORD))
    separators = F.regexp_count(line, F.lit(r"[|»•·]| > "))
    marks = F.regexp_count(line, F.lit(r"[!#$%&*+<=>\\^_`{}~]"))
    unpunctuated = (n_words >= 10) & ~marked
    initials = "".join(sorted({phrase[0] for phrase in BOILERPLATE}))
    phrases = f"(?i)(?=[{initials}])(?:{'|'.join(BOILERPLATE)})"
    rest = F.length(F.regexp_replace(line, phrases, ""))
    return (
        F.when((separators >= 2) & (6 * separators >= n_words), "navigation")
        .when(unpunctuated | (marks > 1 + marks_per_word * n_words), "punctuation")
        .when(line.rlike(phrases) & (4 * rest <= 3 * F.length(line)), "boilerplate")
    )


def judge(
    docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_share: float = 0.5, min_kept_share: float = 0.5
) -> DataFrame:
    """``docs`` with a struct column ``quality``.

    It holds the text's statistics, ``base_failed`` (too few words, or too many
    in repeated triples), ``cleaned`` (the good lines), ``kept_share`` (the share
    of characters in good lines among all lines with a word) and ``kept``: base
    rules passed and the share is at least ``min_kept_share``. A null or empty
    text has zero counts, fails the base rules and is not kept. A column already
    named ``quality`` is replaced.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(WORD))
    size = lambda found: F.aggregate(found, F.lit(0).cast("bigint"), lambda n, line: n + F.length(line))
    cleaning = let(lines, lambda every: let(
        F.flatten(F.transform(wrapped_runs(every), lambda run: let(
            F.exists(run, lambda line: line.rlike(SENTENCE_MARK)),
            lambda marked: F.filter(run, lambda line: line_fault(line, marked).isNull()),
        ))),
        lambda good: F.struct(
            F.array_join(good, "\n").alias("cleaned"),
            F.coalesce(F.try_divide(size(good), size(every)), F.lit(0.0)).alias("kept_share"),
        ),
    ))

    def verdict(s: Column, c: Column) -> Column:
        failed = (s["n_words"] < min_words) | (s["n_repeat_words"] > max_repeat_share * s["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[s[n].alias(n) for n in names], failed.alias("base_failed"),
            c["cleaned"].alias("cleaned"), c["kept_share"].alias("kept_share"),
            (~failed & (c["kept_share"] >= min_kept_share)).alias("kept"),
        )

    return docs.withColumn("quality", let(text_statistics(F.col(text)), lambda s: let(cleaning, lambda c: verdict(s, c))))
