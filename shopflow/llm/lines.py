"""Drop boilerplate lines: lines that a large share of a site's pages have.

A navigation bar or a licence note repeats on page after page of one site,
whatever it says. So a line is judged by how many of the site's different
pages contain it, not by how often it occurs overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import free_name

MAX_SHARE = 0.02
MIN_PAGES = 2


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of the lines on more than `max_share` of its pages: (site, boilerplate array).

    Pages with the same text count as one page, so a copied page does not
    turn its own lines into boilerplate. A line on a
    single page repeats nothing, whatever its share; from `min_pages` on the
    share alone decides, on small sites as on large ones. A page of n lines can make at most n / max_share lines of its
    site boilerplate, so the arrays stay short however large the site is.
    """
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), _has_word), lambda line: F.xxhash64(line)))
    pages = (docs.where(F.col("text").isNotNull())
             .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), hashes.alias("lines")).distinct())
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    return (counts.where(F.col("n") >= min_pages).alias("c")
            .join(totals.alias("t"), F.expr("c.site <=> t.site"))
            .where(F.col("n") > F.lit(max_share) * F.col("pages"))
            .groupBy("c.site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Documents with boilerplate lines cut from `text`, plus `n_lines` and `n_dropped`.

    Lines end at a line feed and are compared exactly. Lines without a word
    are not judged and stay. Null and empty texts stay as they are; a null
    site is a site. Repeated rows are treated alike. A document may end up
    empty. Input columns named n_lines or n_dropped are replaced; an empty
    table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    of, found = free_name(docs, "boilerplate_site"), free_name(docs, "boilerplate")
    lists = boilerplate_lines(docs, site, max_share, min_pages)
    lists = lists.select(F.col("site").alias(of), F.col("boilerplate").alias(found))
    joined = docs.join(lists, F.col(site).eqNullSafe(F.col(of)), "left")
    known = F.coalesce(F.col(found), F.array().cast("array<bigint>"))
    kept = F.filter(_lines(F.col("text")), lambda line: ~(F.array_contains(known, F.xxhash64(line)) & _has_word(line)))
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_kept = F.when(F.col(found).isNull(), n_lines).otherwise(F.size(kept))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
                         F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
                         F.when(F.col("text").isNull(), 0).otherwise(n_lines - n_kept).cast("long").alias("n_dropped"))
