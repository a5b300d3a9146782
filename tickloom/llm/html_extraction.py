"""Main-text extraction from web pages, using consensus among the pages of each host.

Scoring a page in isolation is unreliable, since comments or a notice may be longer than the
article. Pages on the same host share templates, so each page scores its containers and votes for
the generalised tag-and-class path of the best one. Spark aggregates the votes per host, and each
page is then parsed again and extracted using the winning paths. A host can have any number of
winning paths, since a page only looks up the paths it contains. Votes are combined map-side and
lookups are broadcast or salted, so a hot host does not cause skew.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    BROADCAST_ROWS,
    make_batch_udf,
    digest,
    compute_salt,
    salted,
    collect_salts,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tickloom.llm.html_outline import Outline
from tickloom.storage import materialize

_VOTE_SCHEMA = "host long, path long, content long, page long, chosen boolean"
_EXTRACT_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)
_EXTRACT_SCHEMA = "text string, path string, by_consensus boolean"


@dataclass(frozen=True)
class VotingConfig:
    """Thresholds for selecting each host's content and boilerplate paths.

    Votes are deduplicated by text, so duplicate pages or a static notice cannot decide the result.
    A path wins with at least ``least_votes`` votes and a majority of the pages that contain it. A
    path whose text is identical across at least ``least_repeats`` distinct articles is boilerplate.
    Pages with no winning path fall back to their own container scores.
    """

    least_votes: int = 2
    least_repeats: int = 5


def hash_url_host(url: Column) -> Column:
    """Hash the lowercased URL host, excluding user info and port. Return null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.when(host != "", F.xxhash64(F.lower(host)))


def _generate_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = set()
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            outline = Outline(html.as_py())
            if best := outline.best():
                fingerprints = outline.fingerprints()
                votes.update(
                    (
                        host,
                        path,
                        fingerprint,
                        fingerprints[best.path],
                        path == best.path,
                    )
                    for path, fingerprint in fingerprints.items()
                )
        if votes:
            yield pa.record_batch(
                list(zip(*votes)), ["host", "path", "content", "page", "chosen"]
            )


def host_paths(pages: DataFrame, config: VotingConfig = VotingConfig()) -> DataFrame:
    """Return one row per winning or boilerplate ``path`` of each ``host``.

    ``merit`` is the score of a winning path, and null for boilerplate.
    """
    html_df = pages.select(
        hash_url_host(F.col("url")).alias("host"), sanitize_text("html").alias("html")
    )
    votes_df = (
        html_df.filter(F.col("host").isNotNull())
        .mapInArrow(_generate_votes, _VOTE_SCHEMA)
        .distinct()
    )
    per_text_df = votes_df.groupBy("host", "path", "content").agg(
        F.max("chosen").alias("chosen"), F.count("*").alias("pages")
    )
    per_path_df = per_text_df.groupBy("host", "path").agg(
        F.count_if("chosen").alias("votes"),
        F.count("*").alias("texts"),
        F.sum("pages").alias("pages"),
    )
    n_votes = F.col("votes")
    n_texts = F.col("texts")
    is_winner = F.col("wins")
    per_path_df = per_path_df.withColumn(
        "wins", (n_votes >= config.least_votes) & (2 * n_votes > n_texts)
    )
    selected_df = per_path_df.filter(
        is_winner | ((n_texts == 1) & (F.col("pages") >= config.least_repeats))
    )
    # Smooth with two negative pseudo-votes so that a rare path cannot outrank a well-supported one.
    return selected_df.select(
        "host", "path", F.when(is_winner, n_votes / (n_texts + 2)).alias("merit")
    )


def _extract_page(
    html: str, scores: Mapping[int, float | None]
) -> tuple[str, str | None, bool]:
    outline = Outline(html)
    known_paths = {path for path in outline.paths() if path in scores}
    boilerplate = {path for path in known_paths if scores[path] is None}
    return outline.extract(
        sorted(known_paths - boilerplate, key=lambda path: (-scores[path], path)),
        boilerplate,
    )


def _extract_by_broadcast(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Extract text by broadcasting a small ``host_paths`` table, avoiding a shuffle of the pages."""
    scores_by_host = {}
    for host, path, score in paths.collect():
        scores_by_host.setdefault(host, {})[path] = score
    broadcast_scores = pages.sparkSession.sparkContext.broadcast(scores_by_host)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (page.as_py().values() for page in batch)
            results = [
                _extract_page(html, broadcast_scores.value.get(host, {}))
                for html, host in rows
            ]
            yield pa.array(results, _EXTRACT_TYPE)

    page = F.struct(
        sanitize_text("html").alias("html"), hash_url_host(F.col("url")).alias("host")
    )
    return with_struct_fields(pages, make_batch_udf(_EXTRACT_SCHEMA, extract)(page))


def _extract_page_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        paths = [sorted(Outline(html.as_py()).paths()) for html in batch]
        yield pa.array(paths, pa.list_(pa.int64()))


def _get_page_path_scores(pages: DataFrame, paths: DataFrame, key: Column) -> DataFrame:
    """Return each page's ``key`` with the list of ``host_paths`` rows matching its containers."""
    host = hash_url_host(F.col("url"))
    outlines_df = pages.filter(host.isNotNull()).select(
        key.alias("page"),
        host.alias("host"),
        make_batch_udf("array<long>", _extract_page_paths)(sanitize_text("html")).alias(
            "paths"
        ),
    )
    page_paths_df = materialize(outlines_df.distinct(), "page-paths").select(
        "page", "host", compute_salt("page"), F.explode("paths").alias("path")
    )
    salts_df = page_paths_df.groupBy("host", "path").agg(collect_salts())
    matched_df = page_paths_df.join(
        salted(paths.join(salts_df, ["host", "path"])), ["host", "path", "salt"]
    )
    return matched_df.groupBy("page").agg(F.collect_list(F.struct("path", "merit")))


def _extract_by_join(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Extract text by joining to a ``host_paths`` table of any size, at the cost of an extra parse."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (page.as_py().values() for page in batch)
            results = [
                _extract_page(
                    html, {entry["path"]: entry["merit"] for entry in entries or ()}
                )
                for html, entries in rows
            ]
            yield pa.array(results, _EXTRACT_TYPE)

    key_col = unique_column_name(pages, "page")
    scores_col = unique_column_name(pages, "merits")
    key = digest(F.col("page_id"), sanitize_text("url"), sanitize_text("html"))
    page_scores_df = _get_page_path_scores(pages, paths, key).toDF(key_col, scores_col)
    joined_df = pages.withColumn(key_col, key).join(page_scores_df, key_col, "left")
    page = F.struct(sanitize_text("html").alias("html"), scores_col)
    return with_struct_fields(
        joined_df, make_batch_udf(_EXTRACT_SCHEMA, extract)(page)
    ).drop(key_col, scores_col)


def extract_main_text(
    pages: DataFrame, config: VotingConfig = VotingConfig()
) -> DataFrame:
    """Extract the main article from each full HTML document into a ``text`` column.

    The input must have ``page_id``, ``url`` and ``html`` columns. Menus, headers, footers,
    sidebars, notices, ads, forms, scripts and comments are removed. HTML entities are decoded,
    whitespace within a block is collapsed, and each block or ``<br>``-delimited line becomes one
    output line. ``path`` identifies the container, and ``by_consensus`` indicates whether it was
    selected by the host-level vote.

    Null, empty or textless pages return empty text and a null path. Pages without a host are scored
    in isolation. Ties go to the first container. Duplicate rows are preserved but vote only once.
    Input columns with the same names as the output columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    paths = materialize(host_paths(pages, config), "host-paths")
    extract = (
        _extract_by_broadcast if paths.count() <= BROADCAST_ROWS else _extract_by_join
    )
    return extract(pages, paths)
