"""Find credentials in documents: known forms, and strings of high entropy.

Strings of 20 or more letters, digits and base64 signs that mix letters and digits are
candidates. A window slides over each; the counts of its characters are updated with the
one that enters and the one that leaves, which gives the window's Shannon entropy. The
highest is held against the limit of the string's character class. Forms on the allow
list are let through. Everything runs as SQL expressions on the rows where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.spans import bind, find_spans, labelled, written
from lendlake.llm.tables import read_text_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])(?=[0-9+/=_-]*+[A-Za-z])[A-Za-z0-9+/=_-]{20,}+"
WINDOW = 20
#: Lowest entropy in bits of a window that counts as random, by character class.
LIMITS = {"hex": 3.1, "base64": 3.7}
#: Forms that look random but are no secrets: UUIDs, content digests named as such, placeholders, plain paths and word lists.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha512|md5)[-=]",
    r"^[/_-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([/_-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[/_=-]*$",
)

#: Words of examples. Of a path, they let through only the part that they stand in.
EXAMPLES = r"(?i)example|sample|placeholder|x{6}|abcdef|012345|123456"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row."""

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(signs: Column, state: Column, i: Column) -> Column:
        enter = F.instr(F.lit(ALPHABET), F.get(signs, i - 1))
        leave = F.when(i > window, F.instr(F.lit(ALPHABET), F.get(signs, i - window - 1))).otherwise(0)

        def moved(at: Column) -> Column:
            came, went = F.get(state["counts"], at["enter"]), F.get(state["counts"], at["leave"])
            change = weight(came + 1) - weight(came) + F.when(at["leave"] > 0, weight(went - 1) - weight(went)).otherwise(0.0)
            total = state["total"] + F.when(at["enter"] == at["leave"], 0.0).otherwise(change)
            counts = F.transform(state["counts"], lambda n, j: n + (j == at["enter"]).cast("int") - (j == at["leave"]).cast("int"))
            best = F.when(i >= window, F.greatest(state["best"], F.log2(F.lit(float(window))) - total / window)).otherwise(state["best"])
            return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

        return bind(F.struct(enter.alias("enter"), leave.alias("leave")), moved)

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return bind(F.split(value, ""), lambda signs: F.aggregate(F.sequence(F.lit(1), F.length(value)), start, lambda state, i: step(signs, state, i), lambda state: state["best"]))


def looks_random(value: Column, limits: dict[str, float] = LIMITS, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate passes the allow list and reaches its class's entropy limit."""
    listed = F.lit(False)
    for form in allowed:
        listed = listed | value.rlike(form)

    def high(part: Column) -> Column:
        return window_entropy(part) >= F.when(part.rlike("^([0-9a-f]+|[0-9A-F]+)$"), limits["hex"]).otherwise(limits["base64"])

    rest = F.filter(F.split(value, "[/=]+"), lambda part: (F.length(part) >= WINDOW) & ~part.rlike(EXAMPLES))
    return F.when(listed, False).when(value.rlike(EXAMPLES), F.exists(rest, high)).otherwise(high(value))


def scan_secrets(docs: DataFrame, limits: dict[str, float] = LIMITS, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets in every row of ``docs``: ``doc_id``, counts and ``spans`` by kind.

    ``assign``, ``access`` and ``hex`` hold the known forms, ``random`` what only the entropy
    shows (not what overlaps a known form). A null or empty text has none; repeated rows
    are scanned each; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        find_spans(text, ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6, where=text.rlike("[:=]")).alias("assign"),
        find_spans(text, ACCESS, where=text.contains("AKIA")).alias("access"),
        find_spans(text, HEX).alias("hex"),
        find_spans(text, CANDIDATE, lambda v: looks_random(v, limits, allowed)).alias("candidates"),
    )
    known = F.concat("assign", "access", "hex")
    apart = bind(known, lambda spans: F.filter("candidates", lambda c: ~F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))
    return found.select("doc_id", "assign", "access", "hex", apart.alias("random"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of known forms, their digest, and all spans by position."""
    kinds = ("assign", "access", "hex", "random")
    found = scan_secrets(read_text_table(spark, base, "documents"))
    spans = [labelled(F.col(kind), kind, rank) for rank, kind in enumerate(kinds)]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds[:3]),
        F.sha2(written(F.array_sort(F.concat(*spans[:3]))), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(*spans))).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
