"""URL verdicts by host and path rules, shared by pages that redirect to each other."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host, path and query of a url; empty when it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda n: F.regexp_extract(url, _URL, n)
    return _lower(part(1)), part(2), part(3)


def plain_path(path: Column) -> Column:
    """A path without dot segments; an empty one is ``/``. Urls that differ in this only are one."""
    parts = F.split(path, "/")
    none = F.array().cast("array<string>")

    def walk(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    # A dot segment at the end names a folder.
    end = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(none)
    resolved = F.array_join(F.concat(F.aggregate(parts, none, walk), end), "/")
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def node_name(host: Column, path: Column, query: Column) -> Column:
    """What a url is called among its aliases; empty without a host."""
    return F.when(host == "", "").otherwise(F.concat(host, plain_path(path), query))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``(length, rule, verdict)``, or null."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.greatest(none, none, *fits)


def link_targets(url: Column, html: Column) -> Column:
    """The urls that a page names as its canonical address or redirects to."""
    host, path, _ = url_parts(url)
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = r"(?i)\brel\s*=\s*[\x22']?canonical\b"
    refresh = r"(?i)\bhttp-equiv\s*=\s*[\x22']?refresh\b"

    def target(tag: Column) -> Column:
        href = F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\x22']?([^\x22'\s>]*)", 1)
        jump = F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\x22']?([^\x22'\s>]*)", 1)
        to = F.replace(F.when(tag.rlike(canonical), href).otherwise(jump), F.lit("&amp;"), F.lit("&"))
        here = F.concat(F.lit("x://"), host)
        return (
            F.when((to == "") | to.startswith("#"), None)
            .when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
            .when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(to.startswith("//"), F.concat(F.lit("x:"), to))
            .when(to.startswith("/"), F.concat(here, to))
            .when(to.startswith("?"), F.concat(here, path, to))
            .otherwise(F.concat(here, F.regexp_replace(path, "[^/]*$", ""), to))
        )

    named = F.filter(tags, lambda tag: tag.rlike(canonical) | tag.rlike(refresh))
    return F.filter(F.transform(named, target), lambda to: to.isNotNull())


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of``.

    The longest rule that fits a url decides. Other urls take the decision of their
    aliases: canonical links and redirects (``http-equiv=refresh``) in the pages make urls
    equivalent, over any number of steps and in both directions. Among aliases with rules,
    an explicit allow outranks a block; without any, the verdict is allow. A url's scheme
    and fragment do not tell aliases apart, nor do dot segments or a missing path. ``alias_of`` names the smallest url of a group,
    or is null.

    A null url, or one without ``://``, has an empty host and path, no rule and no alias.
    A null page has no links. Repeated rows give repeated results. Other columns are not
    read. An empty table gives an empty result.
    """
    host, path, query = url_parts(F.col("url"))
    rows = stored(
        pages.select(
            F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
        ).select(
            "id", host.alias("host"), path.alias("path"), node_name(host, path, query).alias("node"),
            best_rule(host, path, rules).alias("best"),
            F.coalesce(link_targets(F.col("url"), F.col("html")), F.array()).alias("targets"),
        ),
        "urls",
    )
    to_host, to_path, to_query = url_parts(F.col("to"))
    links = rows.where("node <> ''").select("node", "best", F.explode("targets").alias("to")).select(
        F.col("node").alias("a"), node_name(to_host, to_path, to_query).alias("b"),
        F.col("best.verdict").alias("from_verdict"),
        best_rule(to_host, plain_path(to_path), rules)["verdict"].alias("to_verdict"),
    )
    groups = connected_components(links.select("a", "b"))
    known = links.select(F.col("a").alias("node"), F.col("from_verdict").alias("verdict")).union(
        links.select("b", "to_verdict")
    )
    # "allow" comes before "block", so the minimum lets an explicit allow win.
    decided = (
        known.where("verdict is not null").distinct().join(groups, "node")
        .groupBy("component").agg(F.min("verdict").alias("shared"))
    )
    aliases = groups.join(decided, "component", "left")
    return rows.join(aliases, "node", "left").select(
        F.col("id").alias(id_col), "host", "path", "best.rule",
        F.coalesce("best.verdict", "shared", F.lit("allow")).alias("verdict"),
        F.col("component").alias("alias_of"),
    )
