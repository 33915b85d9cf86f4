"""Extract article text from web pages using site style trees (Yi, Liu and Li, 2003).

The DOMs of each host are merged by node path. Template boilerplate has the same style and content across pages, so
a node's importance is scored by its presentation entropy and the uniqueness of its content. Low-importance branches
are then pruned from every page.

The tree is a DataFrame built with aggregations, so even a very large host is distributed across all tasks. Pages
with the same nodes share a layout, and the branches to keep are selected once per layout.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    octet_length,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.page_outline import parse_outline, signed_hash
from barcast.llm.tables import (
    column,
    id_as_long,
    join_lookup,
    materialize,
    text_or_empty,
)
from barcast.llm.text import slice_by_bytes

_OUTLINE_SCHEMA = """
    page_id bigint, url string, host string, layout bigint, main_hash bigint,
    nodes array<struct<
        node: bigint, parent: bigint, label: string, style: bigint,
        chars: bigint, link_chars: bigint, is_furniture: boolean, in_main: boolean>>,
    blocks array<struct<node: bigint, text: string>>"""

# Prune a branch if its importance is below either threshold: absolute, or relative to the page's main text.
MIN_IMPORTANCE, MIN_RELATIVE_IMPORTANCE = 0.1, 0.7
# The content weight decays exponentially with a node's number of styles, down to a minimum.
_ATTENUATION, _MIN_CONTENT_WEIGHT = 0.9, 0.85
_OUTSIDE_MAIN = 0.6


def extract_articles(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the extracted article `text` for each input row.

    Article blocks are joined with blank lines in document order. Character references are decoded, and whitespace
    within a block is collapsed. Pages are parsed in full regardless of length or depth. Null or empty HTML, or a
    page without an article, produces empty text. A page without a parseable host is treated as its own site. Null
    ids and duplicate rows are preserved, and other columns are ignored. Empty input produces an empty result.
    """
    outlines = parse_outlines(pages, id_column, url_column, html_column)
    layout_nodes = outlines.select(
        "layout", explode(array_distinct("blocks.node")).alias("node")
    ).distinct()
    importance = col("importance")
    layouts = (
        layout_nodes.join(build_style_tree(outlines), "node")
        .groupBy("layout")
        .agg(
            collect_list(struct("node", "importance")).alias("rated"),
            F.max(struct(importance * col("mean_chars"), importance))[
                "importance"
            ].alias("main_importance"),
        )
    )
    threshold = greatest(
        lit(MIN_IMPORTANCE), MIN_RELATIVE_IMPORTANCE * col("main_importance")
    )
    article_nodes = F.filter(
        "rated", lambda scored_node: scored_node["importance"] >= threshold
    )["node"]
    layout_lookup = materialize(
        layouts.select("layout", article_nodes.alias("kept")), "layouts"
    )
    labeled_pages = join_lookup(
        outlines.drop("nodes"), layout_lookup, ["layout"], "page_id", size("kept") + 2
    )
    article_blocks = F.filter(
        "blocks", lambda block: array_contains("kept", block["node"])
    )
    return labeled_pages.select(
        "page_id", "url", array_join(article_blocks["text"], "\n\n").alias("text")
    )


def parse_outlines(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Parse each page once and materialize its DOM nodes and text blocks."""
    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_keys = zip(batch["page_id"].to_pylist(), batch["url"].to_pylist())
            for chunk in slice_by_bytes(batch["html"]):
                rows = [
                    _build_outline_row(html, *next(page_keys))
                    for html in chunk.to_pylist()
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    input_df = pages.select(
        id_as_long(id_column),
        column(url_column).cast("string"),
        text_or_empty(html_column),
    )
    return materialize(
        input_df.toDF("page_id", "url", "html").mapInArrow(parse_partition, schema),
        "outlines",
        "zstd",
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Build each site's style tree: `host`, `node`, `parent`, `label`, `pages`, `mean_chars` and `importance` (0-1).

    Duplicates of an article count as one page. Entropy alone cannot distinguish an article from user comments or
    rotating ads, or score a single-page site, so it is weighted by markup signals: the fraction of non-link text,
    and how often the node is flagged as boilerplate or falls outside the page's main branch.
    """
    features = transform(
        "blocks",
        lambda block: struct(
            block["node"].alias("node"),
            xxhash64(block["text"]).alias("feature"),
            octet_length(block["text"]).alias("size"),
        ),
    )
    unique_pages = materialize(
        outlines.select(
            "layout",
            "main_hash",
            struct("host", "nodes", features.alias("features")).alias("page"),
        )
        .groupBy("layout", "main_hash")
        .agg(F.min("page").alias("page"))
        .select("page.*"),
        "site-pages",
    )
    page_count = col("pages")
    frequency = col("uses")
    sum_columns = ("chars", "link_chars", "is_furniture", "in_main")
    totals = [F.sum(col(name).cast("long")).alias(name) for name in sum_columns]
    weighted_log_sum = F.sum(frequency * log(frequency)).alias("alike")
    style_stats = (
        unique_pages.select("host", inline("nodes"))
        .groupBy("host", "node", "parent", "label", "style")
        .agg(count("*").alias("uses"), *totals)
        .groupBy("host", "node", "parent", "label")
        .agg(
            F.sum(frequency).alias("pages"),
            count("*").alias("styles"),
            weighted_log_sum,
            *totals,
        )
    )
    # A block distributed uniformly over n pages has entropy log(n).
    content_stats = (
        unique_pages.select(inline(array_distinct("features")))
        .groupBy("node", "feature", "size")
        .agg(count("*").alias("uses"))
        .groupBy("node")
        .agg((F.sum(col("size") * log(frequency)) / F.sum("size")).alias("entropy"))
    )
    # Smooth with a pseudocount of two pages, since very small sites give too little evidence of a template.
    max_entropy = log(page_count + 2)
    style_score = (log(page_count) - col("alike") / page_count) / max_entropy
    content_score = coalesce(1 - col("entropy") / max_entropy, lit(0.0))
    content_weight = greatest(
        F.pow(lit(_ATTENUATION), "styles"), lit(_MIN_CONTENT_WEIGHT)
    )
    markup_weight = (
        (1 - F.pow(col("link_chars") / greatest("chars", lit(1)), 2))
        * (1 - col("is_furniture") / page_count)
        * (_OUTSIDE_MAIN + (1 - _OUTSIDE_MAIN) * col("in_main") / page_count)
    )
    importance = F.round(
        markup_weight
        * (content_weight * content_score + (1 - content_weight) * style_score),
        9,
    )
    metric_columns = [
        (col("chars") / page_count).alias("mean_chars"),
        importance.alias("importance"),
    ]
    return style_stats.join(content_stats, "node", "left").select(
        "host", "node", "parent", "label", "pages", *metric_columns
    )


def _build_outline_row(html: str, page_id: int | None, url: str | None) -> tuple:
    host = _parse_host(url)
    nodes, blocks = parse_outline(html, host or f"page {signed_hash(html)}")
    node_rows = [
        (
            node.key,
            node.parent and node.parent.key,
            node.label,
            signed_hash(" ".join(node.style)),
            node.chars,
            node.link_chars,
            node.is_furniture,
            node.in_main,
        )
        for node in nodes
    ]
    layout_hash = signed_hash(str([(node.key, node.chars > 0) for node in nodes]))
    main_hash = signed_hash(
        "\n".join(text for node, text in blocks if not node.is_furniture)
    )
    return (
        page_id,
        url,
        host,
        layout_hash,
        main_hash,
        node_rows,
        [(node.key, text) for node, text in blocks],
    )


def _parse_host(url: str | None) -> str | None:
    try:
        return urlsplit(url if "//" in url else f"//{url}").hostname if url else None
    except ValueError:
        return None
