"""Remove lines that a site repeats on many of its pages.

A menu or a licence notice is common within one site and rare elsewhere. The
share of a site's distinct page texts that contain a line tells them from
content, so copies of a page do not make its lines boilerplate.

Slightly changed copies of a page are distinct texts, though, and a large group
of them makes its own content look like boilerplate. So for every boilerplate
line, one of the pages that consist largely of such lines stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.lineage import cut

# A line goes if more than this share of its site's distinct pages has it, and at least so many pages.
RATIO = 0.05
LEAST_PAGES = 3
# A page with more than this share of its text in boilerplate lines may be one of many changed copies.
LARGELY = 1 / 3
# So many line hashes (8 bytes each) may be sent to every executor; more are joined by site.
BROADCAST_LINES = 4_000_000


def filled_lines(text: Column) -> Column:
    """The lines without the spaces around them, blank lines left out."""
    return F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")


def site_boilerplate(docs: DataFrame, site: str, text: str) -> DataFrame:
    """For each site, the hashes of its boilerplate lines and of the texts that stay whole: (site, lines, whole).

    A page has a bounded number of lines, and each line listed is on more than
    ``RATIO`` of the pages. So a site's list holds at most the mean number of
    lines on a page divided by ``RATIO``, however many pages there are. No
    more texts than lines stay whole.
    """
    lines = F.transform(F.array_distinct(filled_lines(F.col(text))), lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("size")))
    pages = cut(docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), lines.alias("lines")).dropDuplicates(["site", "page"]))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("pages"))
    counts = (pages.select("site", F.explode("lines.line").alias("line")).groupBy("site", "line")
              .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES))
    common = counts.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("n") > RATIO * F.col("pages"))
    found = cut(common.groupBy("site").agg(F.collect_list("line").alias("common")))

    size = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])
    shared = F.filter("lines", lambda line: F.array_contains("common", line["line"]))
    whole = (pages.join(sent(found, "common"), pages["site"].eqNullSafe(found["site"])).select(pages["site"], "page", "lines", shared.alias("shared"))
             .where(size(F.col("shared")) > LARGELY * size(F.col("lines")))
             .select("site", "page", F.explode("shared.line").alias("line")).groupBy("site", "line").agg(F.min("page").alias("page"))
             .groupBy(F.col("site").alias("of")).agg(F.collect_set("page").alias("whole")))
    return (found.join(whole, F.col("site").eqNullSafe(F.col("of")), "left")
            .select("site", F.col("common").alias("lines"), F.coalesce("whole", F.array().cast("array<bigint>")).alias("whole")))


def sent(found: DataFrame, lines: str) -> DataFrame:
    """``found``, to be sent to every executor if its lists in ``lines`` are short enough."""
    size = found.agg(F.coalesce(F.sum(F.size(lines)), F.lit(0))).first()[0]
    return F.broadcast(found) if size <= BROADCAST_LINES else found


def without_boilerplate(docs: DataFrame, site: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``dropped_lines``, their number.

    All other lines stay as they are and in order, and so do the texts that
    stay whole. Rows without a site form a site of their own. NULL text stays
    NULL and drops nothing.
    """
    found = cut(site_boilerplate(docs, site, text))
    joined = docs.join(sent(found, "lines"), docs[site].eqNullSafe(found["site"]), "left")
    lines = F.split(docs[text], "\n")
    common = F.when(~F.array_contains(found["whole"], F.xxhash64(docs[text])), found["lines"]).otherwise(F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(common, F.xxhash64(F.trim(line))))
    return (joined.select(*[docs[c] for c in docs.columns if c != text], lines.alias("_all_lines"), kept.alias("_kept_lines"))
            .select(*[F.array_join("_kept_lines", "\n").alias(c) if c == text else F.col(c) for c in docs.columns],
                    F.coalesce(F.size("_all_lines") - F.size("_kept_lines"), F.lit(0)).alias("dropped_lines")))
