"""Main-text extraction by inferring each host's template (ExAlg; Arasu and Garcia-Molina, 2003).

Tokens that a template generates together occur equally often on every page, so tokens with the same
occurrence vector form an equivalence class. Large, frequent classes that are ordered and properly nested
make up the template. All other text fills the template's slots, from which the article is extracted.

Pages are parsed once and never grouped by host. Each occurrence vector is represented by an additive
checksum that tasks compute independently, and all other per-host statistics are aggregates too.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    col,
    collect_list,
    explode,
    get,
    inline_outer,
    lit,
    lower,
    nullif,
    regexp_extract,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from remitlake.llm.html_templates import (
    INVALID_ORDER,
    ROOT_CLASS,
    SlotProfile,
    hash_class_orders,
    find_main_text_positions,
    assign_text_slots,
)
from remitlake.llm.html_tokens import TEXT, WRAPPER, tokenize
from remitlake.llm.words import iter_strings
from remitlake.operators.joins import join_on_key
from remitlake.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_TOKENS_SCHEMA = "roles array<long>, kinds array<byte>, prose array<int>, linked array<int>, texts array<string>"
_ROLE_STATS_SCHEMA = (
    "array<struct<role long, is_text boolean, times int, prose_share float>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds an equivalence class must meet to be part of a host's template.

    Attributes:
        size: the minimum number of tokens in the class.
        pages: the minimum number of pages containing the class.
        page_share: the minimum fraction of the host's pages containing the class.
        text_pages: the minimum number of pages a text must appear on to count as template text rather than data.
        disorder: the maximum fraction of the class's pages on which it may be out of order or improperly nested.
    """

    size: int = 2
    pages: int = 2
    page_share: float = 0.02
    text_pages: int = 4
    disorder: float = 0.05


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `page_id`, `url` and the article's ordered text `blocks` for each input row (`page_id`, `url`, `html`).

    Null or empty HTML and boilerplate-only pages have no blocks. Pages are never truncated. A page with
    no host, or whose host has too few pages or only duplicates of one, has no template and is scored on
    its own text alone. If containers tie on weight, the first is chosen. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input returns no rows.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    tokens = _apply_page_udf(tokenize, _TOKENS_SCHEMA, "html")
    parsed = pages.select("page_id", "url", host.alias("host"), tokens.alias("tokens"))
    parsed = materialize(
        parsed.select(
            "page_id", "url", "host", xxhash64("tokens.roles").alias("page"), "tokens.*"
        )
    )
    templates = materialize(
        infer_templates(parsed.where("host IS NOT NULL"), thresholds)
    )
    profiled_templates = materialize(
        join_on_key(templates, _build_slot_profiles(parsed, templates), ["host"])
    )

    def select_blocks(
        roles, kinds, prose, member_roles, class_ids, slots, mean_prose, mean_linked
    ) -> list[int]:
        profiles = dict(
            zip(slots, map(SlotProfile, mean_prose, mean_linked), strict=True)
        )
        text_slots = assign_text_slots(
            roles, kinds, dict(zip(member_roles, class_ids, strict=True))
        )
        main_positions = set(
            find_main_text_positions(kinds, prose, text_slots, profiles)
        )
        text_positions = (pos for pos, kind in enumerate(kinds) if kind == TEXT)
        return [i for i, pos in enumerate(text_positions) if pos in main_positions]

    template_cols = (
        "members.role",
        "members.class",
        "profiles.slot",
        "profiles.prose",
        "profiles.linked",
    )
    block_indices = _apply_page_udf(
        select_blocks, "array<int>", "roles", "kinds", "prose", *template_cols
    )
    selected = join_on_key(parsed, profiled_templates, ["host"]).select(
        "page_id", "url", "texts", block_indices.alias("numbers")
    )
    return selected.select(
        "page_id",
        "url",
        transform("numbers", lambda i: get("texts", i)).alias("blocks"),
    )


def find_equivalence_classes(
    parsed: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the large, frequent equivalence classes: `host`, `class`, token `roles` and the `pages` count."""

    def count_roles(roles, kinds, prose) -> list[tuple[int, bool, int, float]]:
        # Add one root token per page, so that its occurrence vector gives the host's page count.
        counts = Counter(
            [(ROOT_CLASS, WRAPPER, 0), *zip(roles, kinds, prose, strict=True)]
        )
        total = sum(prose) or 1
        return [
            (role, kind == TEXT, count, count * size / total)
            for (role, kind, size), count in counts.items()
        ]

    role_stats = _apply_page_udf(
        count_roles, _ROLE_STATS_SCHEMA, "roles", "kinds", "prose"
    )
    occurrences = parsed.select("host", "page", inline_outer(role_stats))
    vectors = occurrences.groupBy("host", "role", "is_text").agg(
        F.count("*").alias("pages"),
        F.sum(shiftright(xxhash64("page", "times"), 32)).alias("checksum"),
        (F.min("page") != F.max("page")).alias("varied"),
        avg("prose_share").alias("prose_share"),
    )
    min_pages = when(col("is_text"), thresholds.text_pages).otherwise(thresholds.pages)
    vectors = materialize(vectors.where(col("varied") & (col("pages") >= min_pages)))
    page_counts = vectors.where(col("role") == ROOT_CLASS).select(
        "host", col("pages").alias("host_pages")
    )
    frequent = join_on_key(
        vectors.where(col("role") != ROOT_CLASS), page_counts, ["host"]
    )
    frequent = frequent.where(col("pages") >= thresholds.page_share * col("host_pages"))
    # Treat a class as a duplicated article if it has no markup, or if it dominates a minority of the host's pages.
    dominates_minority = (F.sum("prose_share") > 0.5) & (
        2 * col("pages") <= F.max("host_pages")
    )
    classes = frequent.groupBy(
        "host", "pages", xxhash64("pages", "checksum").alias("class")
    ).agg(
        collect_list("role").alias("roles"),
        (bool_and("is_text") | dominates_minority).alias("copied"),
    )
    return classes.where((F.size("roles") >= thresholds.size) & ~col("copied")).drop(
        "copied"
    )


def infer_templates(parsed: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return each host's template as the `members` (`role`, `class`) of its valid equivalence classes."""
    classes = materialize(find_equivalence_classes(parsed, thresholds))

    def hash_orders(roles, member_roles, class_ids, ranks) -> list[tuple[int, int]]:
        class_by_role = dict(zip(member_roles, class_ids, strict=True))
        rank_by_class = dict(zip(class_ids, ranks, strict=True))
        return list(hash_class_orders(roles, class_by_role, rank_by_class).items())

    order_hashes = _apply_page_udf(
        hash_orders,
        "array<struct<class long, shape long>>",
        "roles",
        "members.role",
        "members.class",
        "members.rank",
    )
    page_orders = join_on_key(
        parsed, _collect_class_members(classes), ["host"], "inner"
    ).select("host", inline_outer(order_hashes))
    order_counts = (
        page_orders.where(col("shape") != INVALID_ORDER)
        .groupBy("host", "class", "shape")
        .count()
    )
    top_order_counts = order_counts.groupBy("host", "class").agg(
        F.max("count").alias("agreeing")
    )
    is_valid = col("agreeing") >= (1 - thresholds.disorder) * col("pages")
    return _collect_class_members(
        classes.join(top_order_counts, ["host", "class"]).where(is_valid)
    )


def _collect_class_members(classes: DataFrame) -> DataFrame:
    """Collect class members into one row per host.

    Every token appears on a minimum fraction of the host's pages, so the row size is bounded by the page size.
    """
    rank = col("pages") * F.size("roles")
    tokens = classes.select(
        "host", "class", rank.alias("rank"), explode("roles").alias("role")
    )
    return tokens.groupBy("host").agg(
        collect_list(struct("role", "class", "rank")).alias("members")
    )


def _build_slot_profiles(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    def sum_slot_lengths(
        roles, kinds, prose, linked, member_roles, class_ids
    ) -> list[tuple[int, int, int]]:
        totals: dict[int, tuple[int, int]] = {}
        for pos, slot in assign_text_slots(
            roles, kinds, dict(zip(member_roles, class_ids, strict=True))
        ).items():
            prose_chars, link_chars = totals.get(slot, (0, 0))
            totals[slot] = prose_chars + prose[pos], link_chars + linked[pos]
        return [(slot, *total) for slot, total in totals.items() if slot != ROOT_CLASS]

    columns = ("roles", "kinds", "prose", "linked", "members.role", "members.class")
    slot_lengths = _apply_page_udf(
        sum_slot_lengths, "array<struct<slot long, prose long, linked long>>", *columns
    )
    page_slots = join_on_key(parsed, templates, ["host"], "inner").select(
        "host", inline_outer(slot_lengths)
    )
    means = (
        page_slots.dropna()
        .groupBy("host", "slot")
        .agg(avg("prose").alias("prose"), avg("linked").alias("linked"))
    )
    return means.groupBy("host").agg(
        collect_list(struct("slot", "prose", "linked")).alias("profiles")
    )


def _apply_page_udf(func: Callable, result_ddl: str, *columns: str) -> Column:
    """Apply `func` to each page's string or array columns as an Arrow UDF, treating nulls as empty."""
    result_type = DataType.fromDDL(result_ddl)

    def iter_values(column: pa.Array) -> Iterator:
        if not pa.types.is_list(column.type):
            return iter_strings(column)
        items = column.values.to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_numpy()
        return (items[start:end].tolist() for start, end in pairwise(offsets))

    def apply_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *map(iter_values, arrays))), to_arrow_type(result_type)
        )

    return arrow_udf(apply_batch, result_type)(*columns)
