"""Find credentials in texts, and link the parts of credentials that come in pieces.

Strong kinds are reported wherever they stand: assignments such as `password = ...`, access
identifiers and long hex strings.  A 40-character key or a web address means little alone.
Such weak parts are reported only where the parts that complete them stand in the same scope.
The scope of a part reaches some characters to both sides of it.  A key needs an access
identifier, and an address needs an access identifier and a secret.

All work is done by built-in SQL functions.  Regular expressions give the matches of a text and
the pieces between them, and running sums of their lengths give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strong kinds.  Keywords of assignments count in either case, and values need 8 characters.
#: Access identifiers have at least 16 characters and hex strings 32.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
MIN_VALUE = 8
#: Weak kinds: a key of exactly 40 base-64 characters that is no hex string, and a web address.
WEAK = {
    "key": "(?<![A-Za-z0-9+/=])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s"'<>]*)?""",
}
KINDS = [*STRONG, *WEAK]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of one kind in order, each with the number of characters since the last."""
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    return F.transform(
        F.filter(zipped, lambda x: x["hit"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), x["hit"].alias("hit")
        ),
    )


def _in_scope(parts: DataFrame, of: DataFrame, reach: int) -> DataFrame:
    """`parts` that have one of the parts `of` within `reach` characters in the same text.

    Text is cut into strips as long as the reach.  The scope of a part touches a few strips,
    and parts are looked up in their own strip only, which holds few of them.
    """
    low, high = F.col("start") - reach, F.col("end") + reach
    strips = F.sequence(F.floor(low / reach), F.floor(high / reach))
    scopes = of.select(
        F.col("doc").alias("of_doc"), F.col("version").alias("of_version"), low.alias("low"), high.alias("high"), F.explode(strips).alias("of_strip")
    )
    same_text = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version"))
    inside = (F.floor(F.col("start") / reach) == F.col("of_strip")) & F.col("start").between(F.col("low"), F.col("high"))
    return parts.join(scopes, same_text & inside, "left_semi")


def credential_parts(docs: DataFrame, reach: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of all credentials in the texts of `docs`, one row per span.

    Returns `doc`, `version` (a hash of key and text), `kind` (a position in KINDS), `start` and
    `end` in code points, the end exclusive.  Equal rows give their spans once.
    """
    value = F.col("text")
    found = [F.when(value.rlike(p), _matches(value, kind, p)) for kind, p in STRONG.items()]
    # Weak parts count only near access identifiers, so other texts are not searched for them.
    found += [F.when(value.contains("AKIA") & value.rlike(p), _matches(value, kind, p)) for kind, p in WEAK.items()]
    texts = docs.select(docs[key].alias("doc"), docs[text].alias("text"), F.xxhash64(docs[key], docs[text]).alias("version"))
    matches = texts.select("doc", "version", F.explode(F.array(*found)).alias("of_kind")).where("of_kind is not null")
    rows = matches.select("doc", "version", F.inline("of_kind")).distinct()
    so_far = Window.partitionBy("doc", "version", "kind").orderBy("nth")
    spans = (
        rows.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far))
        .withColumn("start", F.col("end") - F.length("hit"))
        .where((F.col("kind") != KINDS.index("assign")) | (F.length(F.regexp_extract("hit", ASSIGN, 2)) >= MIN_VALUE))
        .select("doc", "version", "kind", "start", "end")
    )
    of = lambda *kinds: spans.where(F.col("kind").isin([KINDS.index(k) for k in kinds]))
    keys = _in_scope(of("key"), of("access"), reach)
    endpoints = _in_scope(_in_scope(of("endpoint"), of("access"), reach), of("assign").unionByName(keys), reach)
    return of(*STRONG).unionByName(keys).unionByName(endpoints)


def find_credentials(docs: DataFrame, reach: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc` and `spans` for every row of `docs`: its credentials as (kind, start, end).

    Spans are sorted by start, then by the order of KINDS; `kind` is a position in KINDS.  Null
    and empty texts have none.  Rows without a key are searched as well.
    """
    parts = credential_parts(docs, reach, key, text)
    spans = parts.groupBy(F.col("doc").alias("of_doc"), F.col("version").alias("of_version")).agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    )
    rows = docs.select(docs[key].alias("doc"), F.xxhash64(docs[key], docs[text]).alias("version"))
    same = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version"))
    return rows.join(spans, same, "left").select("doc", F.coalesce("spans", F.array()).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
