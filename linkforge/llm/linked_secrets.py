"""Secret scan with linking of multipart credentials.

Strong patterns (assigned secrets, access key ids, long hexadecimal strings) are
reported wherever they match. Weak ones (bare 40-character keys, account names,
service addresses) are common in harmless text, so they are reported only when
the parts that complete a credential stand in the same scope: an interval join
links every weak part with the identifiers and secrets around it.

All work is done by Spark's own functions. Spans are offsets in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkforge.session import checkpoint_dir

#: Strong kinds in report order: pattern, group that is measured, its least length.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Weak kinds: pattern, and the roles that must stand near.
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])", ("identifier",)),
    "account": (r"""(?<![A-Za-z0-9])(?i:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", ("secret",)),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,9}://[A-Za-z0-9_.:@/?&=%-]{4,}""", ("identifier", "secret")),
}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "key": "secret", "account": "identifier",
         "endpoint": "endpoint"}
KINDS = (*STRONG, *WEAK)

#: Characters around a part that belong to its scope.
SCOPE = 300


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Lengths of the text between matches, of the matches, and whether each is
    long enough; null if there is no match. Offsets follow by running sums."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"),
        F.arrays_zip(
            F.slice(F.transform(F.split(text, pattern), F.length), F.lit(1), F.size(whole)).alias("gap"),
            F.transform(whole, F.length).alias("size"),
            F.transform(measured, lambda m: F.length(m) >= least).alias("counts")).alias("hits")))


def _near(weak: DataFrame, parts: DataFrame, role: str, scope: int) -> DataFrame:
    """Rows of ``weak`` that begin in the scope of a part with this role. Text is
    cut into cells, and a part meets only what begins in the cells of its scope."""
    around = parts.filter(F.col("role") == role).select(
        F.col("_row").alias("_in"), F.col("start").alias("_from"), F.col("end").alias("_to"),
        F.explode(F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))).alias("_cell"))
    return weak.join(around, (F.col("_row") == F.col("_in")) & (F.floor(F.col("start") / scope) == F.col("_cell"))
                     & F.col("start").between(F.col("_from") - scope, F.col("_to") + scope), "left_semi")


def _joined(spans: Column) -> Column:
    """kind:start:end of every span, by start and then kind."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_assign``, ``n_access``, ``n_hex``,
    ``strong_spans`` and ``spans`` (all), as text of kind:start:end.

    Null and empty texts have no spans. Rows are told apart by themselves, so ids
    may be null or repeat; columns other than the two named are not read.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = [_matches(text, k, *STRONG[k]) for k in STRONG] + [_matches(text, k, WEAK[k][0], 0, 1) for k in WEAK]
    scanned = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"),
                          F.filter(F.array(*found), lambda x: x.isNotNull()).alias("_found")).checkpoint()

    before = Window.partitionBy("_row", "kind").orderBy("pos")
    parts = (scanned.select("_row", F.explode("_found").alias("f"))
             .select("_row", "f.kind", F.posexplode("f.hits").alias("pos", "hit"))
             .withColumn("end", F.sum(F.col("hit.gap") + F.col("hit.size")).over(before))
             .filter("hit.counts")
             .select("_row", "kind", "end", (F.col("end") - F.col("hit.size")).alias("start"),
                     F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank"),
                     F.element_at(F.create_map(*(F.lit(x) for kv in ROLES.items() for x in kv)), F.col("kind")).alias("role"))
             .checkpoint())
    reported = parts.filter(F.col("kind").isin(*STRONG))
    for kind, (_, roles) in WEAK.items():
        linked = parts.filter(F.col("kind") == kind)
        for role in roles:
            linked = _near(linked, parts, role, scope)
        reported = reported.unionByName(linked)

    span = F.struct("start", "rank", "end")
    strong = F.col("rank") <= len(STRONG)
    by_row = reported.groupBy("_row").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in STRONG),
        F.collect_list(F.when(strong, span)).alias("_strong"), F.collect_list(span).alias("_all"))
    return scanned.select(id_col, "_row").join(by_row, "_row", "left").select(
        id_col, *(F.coalesce(f"n_{k}", F.lit(0).cast("bigint")).alias(f"n_{k}") for k in STRONG),
        F.coalesce(_joined(F.col("_strong")), F.lit("")).alias("strong_spans"),
        F.coalesce(_joined(F.col("_all")), F.lit("")).alias("spans"))
