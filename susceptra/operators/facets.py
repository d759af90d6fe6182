"""Facet filters, facet counts and the facet documents published from the summary lattice.

A reader of the release filters results by up to three parameters, at most one
from each family: the study (``ref_name``); one treatment parameter
(``antibody_names``, ``infected_var_name`` or ``vaccine_name``, where the value
``any`` means "any treatment of that kind"); and one virus parameter
(``var_name``, ``iso_aggkey`` or ``position``).  That gives 32 filter shapes.
For every observed combination the document lists nine facets of experiment
counts; a facet ignores the filters of its own family, so a reader sees what
the other choices in that family would give.

Every count is a lattice row, so a facet list is a lookup, not an aggregation:
each lattice row is tagged with the facets and filter restrictions it serves
(one pass, no per-shape queries) and the lists are assembled once per (facet,
restriction).  Published documents point to those shared lists by path rather
than repeating them: with many combinations per restriction, inline lists would
multiply the output by the number of combinations sharing each list.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter parameters in document order, with their family and lattice dimension.
PARAMS = [
    ("ref_name", "ref", "article"),
    ("antibody_names", "rx", "antibody:any"),
    ("infected_var_name", "rx", "infected_variant"),
    ("vaccine_name", "rx", "vaccine"),
    ("var_name", "virus", "variant"),
    ("iso_aggkey", "virus", "isolate_agg"),
    ("position", "virus", "position"),
]
PARAM_NAMES = [p for p, _, _ in PARAMS]
FAMILY = {p: fam for p, fam, _ in PARAMS}
DIM_OF = {p: dim for p, _, dim in PARAMS}
# The treatment kind that the value 'any' of a treatment parameter stands for.
ANY_KIND = {"antibody_names": "antibody", "infected_var_name": "conv-plasma", "vaccine_name": "vacc-plasma"}
CAMEL = {
    "ref_name": "refName", "antibody_names": "antibodyNames", "infected_var_name": "infectedVarName",
    "vaccine_name": "vaccineName", "var_name": "varName", "iso_aggkey": "isoAggkey", "position": "position",
}


def filter_shapes() -> list[tuple[str, ...]]:
    """The 32 shapes: at most one parameter of each family, in parameter order."""
    ref = [(), ("ref_name",)]
    rx = [(), ("antibody_names",), ("infected_var_name",), ("vaccine_name",)]
    virus = [(), ("var_name",), ("iso_aggkey",), ("position",)]
    shapes = [a + b + c for a, b, c in product(ref, rx, virus)]
    return sorted(shapes, key=lambda s: (len(s), [PARAM_NAMES.index(p) for p in s]))


# Facets: (document key, family, lattice dimension, value column, 'any' sort key,
# kind-wide entry (key, rx_type, sort key) or None, value sort column and kind).
# A sort key is (kind, value) with kind 'int' or 'text'; integers sort before text.
FACETS = [
    ("article", "ref", "article", "ref_name", ("text", "!"), None, ("text", "ref_name")),
    ("antibody:any", "rx", "antibody:any", "antibody_names", ("int", -10),
     ("ab-any", "antibody", ("int", -5)), ("int", "antibody_order")),
    ("antibody", "rx", "antibody", "antibody_names", ("int", -10),
     ("ab-any", "antibody", ("int", -5)), ("int", "antibody_order")),
    ("infectedVariant", "rx", "infected_variant", "infected_var_name", ("text", "!1"),
     ("cp-any", "conv-plasma", ("text", "!2")), ("text", "infected_var_name")),
    ("vaccine", "rx", "vaccine", "vaccine_name", ("int", -10),
     ("vp-any", "vacc-plasma", ("int", -5)), ("int", "vaccine_order")),
    ("isolateAgg", "virus", "isolate_agg", "iso_aggkey", ("text", "!"), None, ("text", "iso_aggkey")),
    ("variant", "virus", "variant", "var_name", ("text", "!"), None, ("text", "var_name")),
    ("isolate", "virus", "isolate", "iso_name", ("text", "!"), None, ("text", "iso_name")),
    ("position", "virus", "position", "position", ("text", "!"), None, ("text", "position")),
]
FACET_NAMES = [f[0] for f in FACETS]
FILTERABLE_DIMS = ["rx_type"] + [dim for _, _, dim in PARAMS]


def _combo_struct(values: dict[str, Column]) -> Column:
    return F.struct(*[
        (values[p] if p in values else F.lit(None)).cast("string").alias(p) for p in PARAM_NAMES
    ])


# For each family, the column that holds what a combination restricts when the family's own filter is left out.
RESTRICTIONS = {family: f"without_{family}" for family in ("ref", "rx", "virus")}


def restriction(family: str) -> Column:
    """The restriction under which a combination's facets of one family are counted."""
    return _qkey({p: F.col(p) for p in PARAM_NAMES if FAMILY[p] != family})


def facet_filters(summary: DataFrame) -> DataFrame:
    """Observed value combinations for the 32 filter shapes, with 'any' for treatment kinds.

    The columns of RESTRICTIONS join a combination to its nine facets in :func:`facet_counts`.

    One scan of the lattice tags each row with every shape whose parameters it
    fills; ``distinct`` then keeps each combination once.
    """
    options = []
    fixed = []
    for shape in filter_shapes():
        if not shape:
            fixed.append({})
            continue
        cond = F.lit(True)
        for p in shape:
            cond = cond & F.col(p).isNotNull()
        options.append(F.when(cond, _combo_struct({p: F.col(p) for p in shape})))
        rx = [p for p in shape if FAMILY[p] == "rx"]
        if rx:
            others = [p for p in shape if p not in rx]
            if not others:
                fixed.append({rx[0]: F.lit("any")})
                continue
            cond = F.lit(True)
            for p in others:
                cond = cond & F.col(p).isNotNull()
            values = {p: F.col(p) for p in others}
            values[rx[0]] = F.lit("any")
            options.append(F.when(cond, _combo_struct(values)))
    observed = summary.select(F.explode(F.array(*options)).alias("c")).where(F.col("c").isNotNull())
    spark = summary.sparkSession
    const = spark.range(1).select(F.explode(F.array(*[_combo_struct(v) for v in fixed])).alias("c"))
    found = observed.unionByName(const).select("c.*").distinct()
    return found.select("*", *[restriction(family).alias(name) for family, name in RESTRICTIONS.items()])


def _qkey(values: dict[str, Column]) -> Column:
    """Canonical text of a filter restriction (absent parameters omitted)."""
    return F.to_json(_combo_struct(values))


def _sort(kind_value, row_value: bool = False) -> tuple[Column, Column, Column]:
    kind, value = kind_value
    v = F.col(value) if row_value else F.lit(value)
    rank = F.when(v.isNull(), F.lit(0)).otherwise(F.lit(1 if kind == "int" else 2))
    as_int = v.cast("bigint") if kind == "int" else F.lit(None).cast("bigint")
    as_text = v.cast("string") if kind == "text" else F.lit(None).cast("string")
    return rank, F.coalesce(as_int, F.lit(0).cast("bigint")), F.coalesce(as_text, F.lit(""))


def _entry(facet: str, role_ok: Column, key: Column, sort, row_sort: bool, skip_dims: list[str],
           dims: Column) -> Column:
    """One facet entry of a lattice row, or null when the row does not serve it."""
    others = F.array_except(dims, F.array(*[F.lit(d) for d in skip_dims]))
    filterable = F.size(F.array_except(others, F.array(*[F.lit(d) for d in FILTERABLE_DIMS]))) == 0
    values: dict[str, Column] = {}
    usable = F.lit(True)
    for p in PARAM_NAMES:
        dim_in = F.array_contains(others, DIM_OF[p])
        v = F.when(dim_in, F.col(p))
        usable = usable & ~(dim_in & F.col(p).isNull())
        if p in ANY_KIND:
            kind_in = F.array_contains(others, "rx_type") & (F.col("rx_type") == F.lit(ANY_KIND[p]))
            v = F.coalesce(v, F.when(kind_in, F.lit("any")))
        values[p] = v
    kind_ok = ~F.array_contains(others, "rx_type") | F.col("rx_type").isin(*ANY_KIND.values())
    rank, s_int, s_text = _sort(sort, row_sort)
    return F.when(
        role_ok & filterable & usable & kind_ok,
        F.struct(
            F.lit(facet).alias("facet"),
            _qkey(values).alias("qkey"),
            key.cast("string").alias("key"),
            F.col("num_experiments").cast("bigint").alias("num_experiments"),
            rank.alias("rank"), s_int.alias("s_int"), s_text.alias("s_text"),
        ),
    )


def facet_entries(summary: DataFrame) -> DataFrame:
    """(facet, restriction, key, count, sort) for every lattice row and facet it serves.

    One narrow projection per facet, unioned, keeps each generated expression
    small enough for whole-stage code generation.
    """
    dims = F.coalesce(F.split(F.col("aggregate_by"), ","), F.array().cast("array<string>"))
    parts = []
    for name, family, dim, value_col, any_sort, kind_entry, value_sort in FACETS:
        entries = []
        family_dims = ["rx_type"] + [DIM_OF[p] for p in PARAM_NAMES if FAMILY[p] == "rx"] if family == "rx" else [
            DIM_OF[p] for p in PARAM_NAMES if FAMILY[p] == family
        ]
        family_dims = sorted(set(family_dims + [dim]))
        no_family = F.size(F.array_intersect(dims, F.array(*[F.lit(d) for d in family_dims]))) == 0
        entries.append(_entry(name, no_family, F.lit("any"), any_sort, False, [], dims))
        if kind_entry is not None:
            key, kind, sort = kind_entry
            others_rx = [d for d in family_dims if d != "rx_type"]
            ok = (
                F.array_contains(dims, "rx_type") & (F.col("rx_type") == F.lit(kind))
                & (F.size(F.array_intersect(dims, F.array(*[F.lit(d) for d in others_rx]))) == 0)
            )
            entries.append(_entry(name, ok, F.lit(key), sort, False, ["rx_type"], dims))
        ok = F.array_contains(dims, dim) & F.col(value_col).isNotNull()
        entries.append(_entry(name, ok, F.col(value_col), value_sort, True, [dim], dims))
        parts.append(
            summary.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facet_counts(entries: DataFrame) -> DataFrame:
    """One row per facet, restriction and key: its experiments, and the columns that order a facet's keys.

    A repeated key keeps its largest count.  Combinations that share a restriction
    share its rows, so nothing is copied per combination and no list is collected.
    """
    return entries.groupBy("facet", F.col("qkey").alias("restriction"), "key").agg(
        F.max_by(F.struct("rank", "s_int", "s_text", "num_experiments"), "num_experiments").alias("s")
    ).select("facet", "restriction", "key", "s.num_experiments", F.col("s.rank").alias("order_kind"),
             F.col("s.s_int").alias("order_number"), F.col("s.s_text").alias("order_text"))


def facet_lists(counts: DataFrame) -> DataFrame:
    """One ordered count list per (facet, restriction), for the published documents."""
    order = F.struct("order_kind", "order_number", "order_text", "num_experiments", "key")
    return counts.groupBy("facet", F.col("restriction").alias("qkey")).agg(
        F.transform(
            F.array_sort(F.collect_list(order)),
            lambda x: F.struct(x["key"].alias("key"), x["num_experiments"].alias("num_experiments")),
        ).alias("counts")
    )


def params_json(prefix: str = "") -> Column:
    """Compact JSON of the present filter parameters, camel-cased, in parameter order."""
    return F.to_json(F.struct(*[F.col(prefix + p).alias(CAMEL[p]) for p in PARAM_NAMES]))


def document_path(params: Column) -> Column:
    """``aa/bb/<60 more hex>.json`` from the SHA-256 of the parameter JSON."""
    h = F.sha2(params, 256)
    return F.concat(F.substring(h, 1, 2), F.lit("/"), F.substring(h, 3, 2), F.lit("/"),
                    F.substring(h, 5, 60), F.lit(".json"))


def facet_fragments(lists: DataFrame) -> DataFrame:
    """Each distinct facet list once, as JSON at a path derived from its (facet, restriction).

    Documents of different filter combinations share most of their lists
    (every combination of one treatment shares that treatment's study list),
    so lists are written once and documents point to them.
    """
    as_map = F.map_from_entries(F.transform("counts", lambda x: F.struct(x["key"], x["num_experiments"])))
    return lists.select(
        "facet", "qkey",
        document_path(F.concat_ws("\n", F.col("facet"), F.col("qkey"))).alias("fragment"),
        F.to_json(as_map).alias("list"),
    )


def facet_documents(filters: DataFrame) -> DataFrame:
    """One JSON document per combination: its parameters and, per facet, the path of its list.

    Every reference is computed from the combination itself, so documents need
    no join or grouping and cost one pass over the combinations.
    """
    refs = []
    for name, family, *_ in FACETS:
        refs.append(document_path(F.concat_ws("\n", F.lit(name), F.col(RESTRICTIONS[family]))).alias(name))
    params = params_json()
    doc = F.struct(F.from_json(params, "map<string,string>").alias("params"), *refs)
    return filters.select(document_path(params).alias("path"), params.alias("params"), F.to_json(doc).alias("document"))
