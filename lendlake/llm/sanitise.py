"""Remove personal data, and the words that would give it away.

Entities are e-mail and IP addresses, card and phone numbers. The other words of a document
that has an entity are its terms. Over the whole corpus, the documents that have both a term
and an entity, held against all documents that have the term, tell how likely the term points
to that entity; the share of the entity's self-information that the term reveals follows. Terms
that reveal more than one threshold are generalised to a placeholder, those beyond a higher
one are removed, wherever they stand, in documents without the entity too. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.spans import BLOCK, SPANS, bind, find_spans, labelled, written
from lendlake.llm.tables import read_text_table
from lendlake.sources.sinks import cut_lineage

LOCAL = "A-Za-z0-9._%+-"
#: Each form begins where a run of its characters begins or the last match ended, which keeps the search linear.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Words of two letters or more, so that short names count.
TERM = r"(?<=[^\p{L}\p{N}])\p{L}{2,}+(?=[^\p{L}\p{N}])"
#: Documents that must have both a term and an entity before the term is judged.
SUPPORT = 3
GENERALISE, REMOVE = 0.9, 0.97
#: Rows up to which a table is sent to all tasks.
FEW = 50_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_range(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0."""

    def luhn(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            twice = digit * 2
            return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

        checked = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
        return F.when(F.length(digits).between(16, 19), checked).otherwise(False)

    return bind(_digits(value), luhn)


def entity_spans(text: Column) -> dict[str, Column]:
    """Entities of a text by kind, with positions in code points."""
    return {
        "email": find_spans(text, EMAIL, where=text.contains("@")),
        "ip": find_spans(text, IP, _in_range, where=text.rlike(r"[0-9]\.[0-9]")),
        "card": find_spans(text, CARD, _is_card, where=text.rlike("[0-9][0-9 -]{14}")),
        "phone": find_spans(text, PHONE, lambda v: F.length(_digits(v)).between(8, 15), where=text.contains("+")),
    }


def document_terms(text: Column) -> Column:
    """Distinct terms of a text, in lower case."""
    tokens = F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+"))
    return F.array_distinct(F.transform(F.filter(tokens, lambda t: t.rlike(r"^\p{L}{2,}+$")), F.lower))


def revealing_terms(terms: DataFrame, mentions: DataFrame, total: int, generalise: float = GENERALISE, support: int = SUPPORT) -> DataFrame:
    """``term`` and ``share``: how much of an entity's information the term reveals, at most, if it is ``generalise`` or more.

    ``terms`` has the ``row`` and ``term`` of all documents, ``outside`` where the term also stands outside of
    e-mail addresses; ``mentions`` has each ``row`` and ``entity`` once, with the number of ``copies`` of the row.
    Repeated rows count each.

    With p the share of documents that have the entity and q its share among those that have
    the term, the term reveals 1 - log q / log p of it. As q is at most the entity's documents by the
    term's, terms too frequent to reveal enough of any entity are left out before the pairs are counted.
    """

    def share(n_joint: Column) -> Column:
        p, q = F.col("n_entity") / F.lit(float(max(total, 1))), F.least(n_joint / F.col("n_term"), F.lit(1.0))
        return F.when(p < 1, 1 - F.log(q) / F.log(p)).otherwise(0.0)

    entities = cut_lineage(mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity")).where(F.col("n_entity") >= support))
    most = entities.agg(F.max("n_entity")).first()[0] or 0
    frequency = terms.groupBy("term").agg(F.count("*").alias("n_term"))
    frequency = frequency.where((F.col("n_term") >= support) & (F.col("n_term") <= 1.001 * most**generalise * max(total, 1) ** (1 - generalise)))
    known = mentions.join(entities, "entity")
    there = terms.where("outside").join(_sent(cut_lineage(known.select("row").distinct())), "row", "left_semi").join(frequency, "term")
    pairs = there.join(known, "row").where(share(F.least("n_entity", "n_term")) >= generalise - 1e-9)
    joint = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_joint")).where(F.col("n_joint") >= support)
    return joint.select("term", share(F.col("n_joint")).alias("share")).where(F.col("share") >= generalise).groupBy("term").agg(F.max("share").alias("share"))


def find_personal_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE, support: int = SUPPORT) -> DataFrame:
    """Personal data of every row of ``docs``: ``doc_id``, ``row``, and spans by kind.

    ``email``, ``ip``, ``card`` and ``phone`` hold entities, ``general`` and ``removed`` the terms to
    generalise and to remove. ``row`` is a key made of id and text. A null or empty text has
    none; repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = entity_spans(F.col("text"))
    found = cut_lineage(rows.select("doc_id", _row_key(), *(spans[k].alias(k) for k in KINDS)))

    named = F.array_distinct(F.transform(F.concat(*KINDS), lambda s: F.lower(s["value"])))
    mentions = found.select("row", F.explode(named).alias("entity")).groupBy("row", "entity").agg(F.count("*").alias("copies"))
    keyed = rows.select(_row_key(), "text")
    outside = F.when(F.col("text").contains("@"), document_terms(F.regexp_replace("text", EMAIL, " ")))
    listed = keyed.select("row", document_terms(F.col("text")).alias("all"), outside.alias("outside"))
    terms = listed.select("row", "outside", F.explode("all").alias("term"))
    terms = terms.select("row", "term", F.coalesce(F.array_contains("outside", F.col("term")), F.lit(True)).alias("outside"))
    revealing = cut_lineage(revealing_terms(terms, mentions, found.count(), generalise, support))
    flagged = terms.where("outside").join(_sent(revealing), "term").groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct("term", "share"))).alias("shares"))
    entities = found.select("row", F.concat(*KINDS).alias("entities")).dropDuplicates(["row"])
    flagged = _sent(cut_lineage(flagged.join(entities, "row")))
    flagged = keyed.join(flagged, "row").select("row", _flagged_spans().alias("flagged")).dropDuplicates(["row"])

    def judged(name: str, chosen) -> Column:
        plain = F.transform(F.filter("flagged", chosen), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value")))
        return F.coalesce(plain, F.array().cast(SPANS)).alias(name)

    return found.join(flagged, "row", "left").select(
        "doc_id", "row", *KINDS, judged("general", lambda t: t["share"] < remove), judged("removed", lambda t: t["share"] >= remove)
    )


def _sent(rows: DataFrame) -> DataFrame:
    """``rows``, which are sent to all tasks in a join if they are few; more are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def _flagged_spans() -> Column:
    """Where the terms of ``shares`` stand in ``text``, outside of ``entities``, with their shares."""
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))
    spans = find_spans(padded, TERM, lambda value: F.map_contains_key("shares", F.lower(value)))
    clear = F.filter(spans, lambda t: ~F.exists("entities", lambda s: (s["start"] < t["end"] - 1) & (t["start"] - 1 < s["end"])))
    return F.transform(clear, lambda t: F.struct((t["start"] - 1).alias("start"), (t["end"] - 1).alias("end"), F.lower(t["value"]).alias("value"), F.element_at("shares", F.lower(t["value"])).alias("share")))


def _row_key() -> Column:
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64("text"), F.length("text")).alias("row")


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``, generalised terms ``[TERM]``;
    removed terms leave nothing. Texts without personal data stay as they are, null included.
    ``n_chars``, if there, is brought up to date; all other columns are kept.
    """
    found = find_personal_data(docs, **thresholds)
    signs = {**{k: f"[{k.upper()}]" for k in KINDS}, "general": "[TERM]", "removed": ""}

    def signed(kind: str, sign: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(sign).alias("sign")))

    cuts = F.array_sort(F.concat(*(signed(kind, sign) for kind, sign in signs.items())))
    key, cut = (f"{name}_{'_'.join(docs.columns)}" for name in ("row", "cuts"))  # names that no column has
    edits = found.select(F.col("row").alias(key), cuts.alias(cut)).where(F.size(cut) > 0).dropDuplicates([key])

    def replaced(text: Column) -> Column:
        """``text`` with its cuts replaced. A block of cuts works on its own part of the text, so long texts are not copied for each cut."""

        def step(part: Column, offset: Column, state: Column, c: Column) -> Column:
            kept = F.substring(part, state["at"] - offset + 1, F.greatest(c["start"] - state["at"], F.lit(0)))
            sign = F.when(c["start"] >= state["at"], c["sign"]).otherwise("")
            return F.struct(F.greatest(state["at"], c["end"]).alias("at"), F.concat(state["out"], kept, sign).alias("out"))

        def add(state: Column, i: Column) -> Column:
            block = F.slice(cut, i * BLOCK + 1, F.lit(BLOCK))
            stop = F.greatest(state["at"], F.array_max(F.transform(block, lambda c: c["end"])))
            start = F.struct(state["at"].alias("at"), F.lit("").alias("out"))
            part = F.substring(text, state["at"] + 1, stop - state["at"])
            edited = bind(part, lambda p: F.aggregate(block, start, lambda s, c: step(p, state["at"], s, c)))
            return bind(edited, lambda e: F.struct(e["at"].alias("at"), F.array_append(state["out"], e["out"]).alias("out")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        blocks = F.sequence(F.lit(0), F.floor((F.size(cut) - 1) / BLOCK).cast("int"))
        return F.aggregate(blocks, start, add, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))

    keyed = docs.withColumn(key, F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64("text"), F.length("text")))
    clean = keyed.join(edits, key, "left").withColumn("text", F.when(F.col(cut).isNull(), F.col("text")).otherwise(replaced(F.col("text"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(cut).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return clean.select(*docs.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts of entities, their digest, and all spans with revealing terms."""
    found = find_personal_data(read_text_table(spark, base, "documents"))
    by_kind = [written(F.array_sort(labelled(F.col(k), k, i))) for i, k in enumerate((*KINDS, "general", "removed"))]
    joined = [F.concat_ws(",", *(F.when(c != "", c) for c in some)) for some in (by_kind[:4], by_kind)]
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.sha2(joined[0], 256).alias("base_sha256"), joined[1].alias("spans"))
