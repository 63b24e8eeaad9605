"""Secret scans: known credential formats, and random-looking strings.

Known formats are found by pattern. Other candidates are long unbroken strings,
scored by the Shannon entropy of a sliding window, with one threshold per
character class. Moving the window by one character changes two counts, so the
entropy is updated instead of computed anew. Strings on an allow-list are
skipped. All of it is SQL functions over the text column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import let

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: Unbroken strings with a digit and a letter, of at least the window's length.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Strings that are long and varied but known not to be secret.
ALLOWED = r"(?i)example|placeholder|changeme|your[-_]|dummy|0123456789|abcdefghij|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(256|384|512)-"
#: The order of kinds among spans with the same start.
KINDS = ("assign", "access", "hex", "entropy")
MASK = "[secret]"
WINDOW = 20


def _running_sum(values: Column) -> Column:
    """Prefix sums of an array, by doubling steps: n log n however long it is."""
    add = lambda v, step: F.transform(v, lambda x, i: x + F.coalesce(F.get(v, i - step), F.lit(0)))
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, add)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches, as ``array<struct<start, end, found>>``.

    Positions count code points; ``end`` is exclusive. The text between matches
    and the matches themselves alternate, so their lengths add up to positions.
    """

    def placed(found: Column, between: Column) -> Column:
        gaps = F.transform(found, lambda m, i: F.length(F.get(between, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        return let(let(gaps, _running_sum), lambda starts: F.transform(found, lambda m, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(m)).alias("end"), m.alias("found")
        )))

    located = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: let(F.split(text, pattern, -1), lambda b: placed(f, b)))
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters.

    With counts c, the entropy is log2(window) - sum(c log2 c) / window. The sum
    changes only by the character that enters and the one that leaves.
    """
    weight = lambda c: F.when(c > 0, c * F.log2(c.cast("double"))).otherwise(0.0)

    def change(inside: Column, char: Column) -> Column:
        count = F.length(inside) - F.length(F.replace(inside, char, F.lit("")))
        return weight(count + 1) - weight(count)

    def step(state: Column, char: Column) -> Column:
        full = F.length(state["inside"]) == window
        shared = F.when(full, F.substring(state["inside"], 2, window)).otherwise(state["inside"])
        leaves = F.when(full, change(shared, F.left(state["inside"], F.lit(1)))).otherwise(0.0)
        total = state["total"] - leaves + change(shared, char)
        return let(F.struct(total.alias("total"), F.concat(shared, char).alias("inside")), lambda new: F.struct(
            new["total"].alias("total"), new["inside"].alias("inside"),
            F.when(F.length(new["inside"]) == window, F.greatest(state["best"], F.log2(F.lit(float(window))) - new["total"] / window))
            .otherwise(state["best"]).alias("best"),
        ))

    start = F.struct(F.lit(0.0).alias("total"), F.lit("").alias("inside"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(string, ""), start, step, lambda s: s["best"])


def secret_spans(text: Column, hex_bits: float = 3.0, mixed_bits: float = 3.7, single_case_bits: float = 3.3) -> Column:
    """All spans as ``array<struct<start, rank, end>>`` in order of start, then
    kind; ``rank`` is the kind's place in :data:`KINDS`.

    Random-looking strings count only outside the spans of known formats. They need
    ``hex_bits`` of entropy if they are hexadecimal, ``single_case_bits`` if they are
    digits and letters of one case, as in base32, and ``mixed_bits`` otherwise. Of
    random base32 strings of the window's length, 99% have 3.3 bits or more. A null or
    empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))

    def ranked(found: Column, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))

    known = F.concat(
        ranked(F.filter(matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["found"], ASSIGNED, 1)) >= 8), "assign"),
        ranked(F.filter(matches(text, ACCESS), lambda m: F.length(m["found"]) >= 16), "access"),
        ranked(matches(text, HEX), "hex"),
    )

    def random_looking(m: Column) -> Column:
        bits = (
            F.when(m["found"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), hex_bits)
            .when(m["found"].rlike("^([0-9a-z]+|[0-9A-Z]+)=*$"), single_case_bits)
            .otherwise(mixed_bits)
        )
        return ~m["found"].rlike(ALLOWED) & (window_entropy(m["found"]) >= bits)

    def with_random(k: Column) -> Column:
        apart = lambda m: ~F.exists(k, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return F.array_sort(F.concat(k, ranked(F.filter(matches(text, CANDIDATE), lambda m: apart(m) & random_looking(m)), "entropy")))

    return let(known, with_random)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by :data:`MASK`, overlapping spans by one."""

    def step(state: Column, s: Column) -> Column:
        before = text.substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mask = F.when((s["start"] >= state["at"]), MASK).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], before, mask).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    joined = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets`` of :func:`secret_spans`; a column of
    that name is replaced."""
    return docs.withColumn("secrets", secret_spans(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` masked; all rows and columns stay."""
    return docs.withColumn(text, let(secret_spans(F.col(text)), lambda spans: masked(F.col(text), spans)))
