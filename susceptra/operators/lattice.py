"""The summary lattice of susceptibility results and the facet counts built on it.

The lattice counts studies, samples, experiments and subjects for 70 grouping
sets: at most one treatment dimension (``rx_type``, ``antibody``,
``antibody:any``, ``antibody:indiv``, ``vaccine``, ``infected_variant``), at
most one virus dimension (``isolate_agg``, ``variant``, ``isolate``,
``position``) and optionally the study (``article``).

The measures are not additive and every dimension fans rows out (a cocktail has
several labels, a pooled cohort several donors), so a cube over one wide join
would be wrong.  Instead each result row gets one row per treatment option and
one per virus option (each including "not grouped"); joining the two on the
result key and doubling for the study dimension gives every (grouping set,
group) the result belongs to.  Each such row emits measure entries
``(group, measure, key, weight)``; one ``distinct`` undoes the fan-out and one
``groupBy`` sums the weights.  Both are partial, map-side combined
aggregations, so the grand total and the hot study never sit whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension names in their declared order; ``aggregate_by`` lists a set's
# dimensions in this order, joined by ','.
DIMENSION_ORDER = [
    "rx_type", "article", "infected_variant", "vaccine", "antibody", "antibody:any",
    "antibody:indiv", "variant", "isolate_agg", "isolate", "position",
]
TREATMENT_DIMS = ["rx_type", "antibody", "antibody:any", "antibody:indiv", "vaccine", "infected_variant"]
VIRUS_DIMS = ["isolate_agg", "variant", "isolate", "position"]
PLASMA_DIMS = ["vaccine", "infected_variant"]

RESULT_KEY = [
    "ref_name", "rx_group", "control_iso_name", "iso_name", "potency_type",
    "control_assay_name", "assay_name",
]

# Group columns of the lattice before descriptive attributes are attached.
GROUP_COLS = ["aggregate_by", "rx_type", "ref_name", "rx_dim", "rx_val", "iso_dim", "iso_val", "iso_val2"]

SUMMARY_COLUMNS = [
    "aggregate_by", "rx_type", "ref_name", "antibody_names", "antibody_order",
    "vaccine_name", "vaccine_order", "infected_var_name", "iso_type", "iso_aggkey",
    "iso_agg_display", "var_name", "control_iso_name", "control_iso_display",
    "control_var_name", "iso_name", "iso_display", "position",
    "num_studies", "num_subjects", "num_samples", "num_experiments",
]


def _key(*columns: str) -> Column:
    """One text for several columns; different values never give the same text."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def _s(c) -> Column:
    return F.lit(c).cast("string") if c is None or isinstance(c, str) else c


def keyed_results(results: DataFrame) -> DataFrame:
    """Results with a row id ``ek``, ``sk`` (study + group) and the count ``n`` (null read as 1).

    Results are unique on their key, so a compact generated id stands for the
    key; the caller writes this table once, which fixes the ids.
    """
    return results.select(
        F.monotonically_increasing_id().alias("ek"),
        _key("ref_name", "rx_group").alias("sk"),
        "ref_name", "rx_name", "rx_group", "rx_type", "control_iso_name", "iso_name",
        F.coalesce(F.col("cumulative_count").cast("bigint"), F.lit(1).cast("bigint")).alias("n"),
    )


def group_members(results: DataFrame, unlinked: DataFrame) -> DataFrame:
    """(ref_name, rx_group, member): a linked result's own treatment, a cohort's members."""
    own = results.where(F.col("rx_name").isNotNull()).select(
        "ref_name", "rx_group", F.col("rx_name").alias("member")
    )
    pooled = unlinked.where(F.col("rx_group").isNotNull()).select(
        "ref_name", "rx_group", F.col("rx_name").alias("member")
    )
    return own.unionByName(pooled).distinct()


def _rx_row(df: DataFrame, dim: str | None, rx_type, rx_val, subj: bool = False) -> DataFrame:
    cols = [
        "ek",
        F.lit(dim).cast("string").alias("rx_dim"),
        _s(rx_type).alias("rx_type_v"),
        _s(rx_val).alias("rx_val"),
    ]
    if subj:
        cols += [F.col("subj_key"), F.col("subj_n")]
    return df.select(*cols)


def member_sets(rx_antibodies: DataFrame) -> DataFrame:
    """(ref_name, rx_name, member_set): the sorted distinct member antibodies of a treatment."""
    return rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct().groupBy("ref_name", "rx_name").agg(
        F.array_join(F.array_sort(F.collect_list("ab_name")), "\u0001").alias("member_set")
    )


def set_labels(sets: DataFrame, cocktails: DataFrame) -> DataFrame:
    """(member_set, label): a treatment's own label, and those of cocktails that share an antibody with it.

    A label depends only on the members, and a single antibody lends its label to
    no other treatment.  Both columns come from the antibody catalog's
    combinations, so the table stays bounded however many studies use them.
    """
    own = cocktails.join(sets, ["ref_name", "rx_name"]).select(
        "member_set", F.col("antibody_names").alias("label")
    ).distinct()
    members = own.select("member_set", "label", F.explode(F.split("member_set", "\u0001")).alias("ab"))
    shared = members.where(F.col("member_set").contains("\u0001")).select("label", "ab").distinct()
    return own.unionByName(members.select("member_set", "ab").join(shared, "ab").select("member_set", "label")).distinct()


def treatment_options(
    keyed: DataFrame,
    sets: DataFrame,
    rx_antibodies: DataFrame,
    antibodies: DataFrame,
    cocktails: DataFrame,
) -> DataFrame:
    """Per result: its non-plasma treatment options.

    These are none, rx_type, each member antibody, the cocktail label and, for
    the shared-antibody labels, the member set (expanded to labels only after
    aggregation, see :func:`lattice_counts`).
    """
    base = keyed.select("ek", "ref_name", "rx_name", "rx_type")
    ab_members = rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct()
    # antibodies is a fixed catalog (tens of rows): broadcasting it is bounded.
    catalog = F.broadcast(antibodies.select("ab_name"))
    indiv = base.join(ab_members, ["ref_name", "rx_name"]).join(catalog, "ab_name")
    names = base.join(cocktails.select("ref_name", "rx_name", "antibody_names"), ["ref_name", "rx_name"])
    by_set = base.join(sets, ["ref_name", "rx_name"])
    return (
        _rx_row(base, None, None, None)
        .unionByName(_rx_row(base, "rx_type", F.col("rx_type"), None))
        .unionByName(_rx_row(indiv, "antibody:indiv", "antibody", F.col("ab_name")))
        .unionByName(_rx_row(names, "antibody", "antibody", F.col("antibody_names")))
        .unionByName(_rx_row(by_set, "antibody:any", "antibody", F.col("member_set")))
        .distinct()
    )


def plasma_options(
    keyed: DataFrame,
    members: DataFrame,
    cp: DataFrame,
    vp: DataFrame,
    subjects: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Per result and donor: the vaccine and infected-variant options with the donor."""
    base = keyed.select("ek", "ref_name", "rx_group").join(members, ["ref_name", "rx_group"])
    subj = subjects.select(
        "ref_name", "subject_name",
        _key("ref_name", "subject_name").alias("subj_key"),
        F.col("num_subjects").cast("bigint").alias("subj_n"),
    )
    vac = base.join(
        vp.select("ref_name", F.col("rx_name").alias("member"), "subject_name", "vaccine_name"),
        ["ref_name", "member"],
    ).join(subj, ["ref_name", "subject_name"])
    # variants is a fixed catalog (tens of rows): broadcasting it is bounded.
    var = F.broadcast(variants.select(F.col("var_name").alias("infected_var_name"),
                                      F.col("var_name").alias("known_var")))
    inf = base.join(
        cp.select("ref_name", F.col("rx_name").alias("member"), "subject_name", "infected_var_name"),
        ["ref_name", "member"],
    ).join(subj, ["ref_name", "subject_name"]).join(var, "infected_var_name", "left")
    return _rx_row(vac, "vaccine", "vacc-plasma", F.col("vaccine_name"), subj=True).unionByName(
        _rx_row(inf, "infected_variant", "conv-plasma", F.col("known_var"), subj=True)
    )


def plasma_donors(keyed: DataFrame, members: DataFrame, plasma: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per result: the donors of its plasma treatment or of its cohort's members."""
    base = keyed.select("ek", "ref_name", "rx_group").join(members, ["ref_name", "rx_group"])
    donors = base.join(
        plasma.select("ref_name", F.col("rx_name").alias("member"), "subject_name"),
        ["ref_name", "member"],
    ).join(subjects.select("ref_name", "subject_name", "num_subjects"), ["ref_name", "subject_name"])
    return donors.select(
        "ek",
        _key("ref_name", "subject_name").alias("subj_key"),
        F.col("num_subjects").cast("bigint").alias("subj_n"),
    ).distinct()


def virus_options(keyed: DataFrame, pair_signatures: DataFrame, sig_dim: DataFrame, isolates: DataFrame) -> DataFrame:
    """Per result: none, its target's variant, spike signature, isolate pair and position."""
    base = keyed.select("ek", "control_iso_name", "iso_name")
    iso = isolates.select("iso_name", "var_name")

    def row(df, dim, v1, v2=None):
        return df.select(
            "ek", F.lit(dim).cast("string").alias("iso_dim"), _s(v1).alias("iso_val"), _s(v2).alias("iso_val2")
        )

    spike = pair_signatures.where(F.col("gene") == F.lit("S")).select(
        "control_iso_name", "iso_name", "iso_aggkey"
    )
    with_sig = base.join(spike, ["control_iso_name", "iso_name"])
    agg = with_sig.join(sig_dim.select("iso_aggkey", "position"), "iso_aggkey")
    variant = base.join(iso, "iso_name").where(F.col("var_name").isNotNull())
    pair = with_sig.join(iso.select("iso_name"), "iso_name").join(
        iso.select(F.col("iso_name").alias("control_iso_name")), "control_iso_name"
    )
    return (
        row(base, None, None)
        .unionByName(row(variant, "variant", F.col("var_name")))
        .unionByName(row(agg, "isolate_agg", F.col("iso_aggkey")))
        .unionByName(row(pair, "isolate", F.col("control_iso_name"), F.col("iso_name")))
        .unionByName(row(agg.where(F.col("position").isNotNull()), "position", F.col("position")))
        .distinct()
    )


def _aggregate_by(with_article: Column) -> Column:
    rx, iso = F.col("rx_dim"), F.col("iso_dim")
    parts = F.array_compact(F.array(
        F.when(rx == F.lit("rx_type"), F.lit("rx_type")),
        F.when(with_article, F.lit("article")),
        F.when(rx != F.lit("rx_type"), rx),
        iso,
    ))
    return F.when(F.size(parts) > 0, F.array_join(parts, ","))


def _with_article(df: DataFrame) -> DataFrame:
    """Each row twice: without and with the study dimension."""
    flag = F.explode(F.array(F.lit(False), F.lit(True))).alias("with_article")
    return df.select("*", flag)


def _group(df: DataFrame) -> list[Column]:
    art = F.col("with_article")
    return [
        _aggregate_by(art).alias("aggregate_by"),
        F.col("rx_type_v").alias("rx_type"),
        F.when(art, F.col("ref_name")).alias("ref_name"),
        "rx_dim", "rx_val", "iso_dim", "iso_val", "iso_val2",
    ]


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups by member set as groups by each of the set's labels."""
    lab = labels.select(F.col("member_set").alias("rx_val"), "label")
    return df.join(lab, "rx_val").withColumn("rx_val", F.col("label")).drop("label")


def experiment_counts(
    keyed: DataFrame, rx_opts: DataFrame, plasma_opts: DataFrame, iso_opts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Only the number of experiments per (grouping set, group): sums, without any distinct keys."""
    rx_all = rx_opts.unionByName(plasma_opts.drop("subj_key", "subj_n")).distinct()
    per_result = _with_article(keyed.select("ek", "ref_name", "n").join(rx_all, "ek").join(iso_opts, "ek"))
    sums = per_result.select(*_group(per_result), "n").groupBy(*GROUP_COLS).agg(F.sum("n").alias("num_experiments"))
    by_set = F.coalesce(F.col("rx_dim") == F.lit("antibody:any"), F.lit(False))
    labelled = _relabel(sums.where(by_set), labels).groupBy(*GROUP_COLS).agg(
        F.sum("num_experiments").alias("num_experiments")
    )
    return sums.where(~by_set).unionByName(labelled)


def facet_groups(counts: DataFrame, cocktails: DataFrame, antibodies: DataFrame, variants: DataFrame) -> DataFrame:
    """Experiment counts with one column per filter parameter, as the facets read them."""
    orders = cocktails.groupBy(F.col("antibody_names").alias("rx_val")).agg(
        F.max("antibody_order").cast("int").alias("antibody_order")
    )
    wild = F.broadcast(variants.where("as_wildtype").select(F.col("var_name").alias("rx_val"), F.lit(True).alias("wild")))
    rx, iso = F.col("rx_dim"), F.col("iso_dim")

    def when(dim: Column, name: str, value: Column | str) -> Column:
        return F.when(dim == F.lit(name), F.col(value) if isinstance(value, str) else value)

    infected = F.when(F.col("wild"), F.lit("Wild Type")).otherwise(F.col("rx_val"))
    return counts.where(F.coalesce(rx != F.lit("antibody:indiv"), F.lit(True))).join(orders, "rx_val", "left").join(
        wild, "rx_val", "left"
    ).select(
        "aggregate_by", "rx_type", "ref_name",
        F.when(rx.isin("antibody", "antibody:any"), F.col("rx_val")).alias("antibody_names"), "antibody_order",
        when(rx, "vaccine", "rx_val").alias("vaccine_name"), F.lit(None).cast("int").alias("vaccine_order"),
        when(rx, "infected_variant", infected).alias("infected_var_name"),
        when(iso, "variant", "iso_val").alias("var_name"), when(iso, "isolate_agg", "iso_val").alias("iso_aggkey"),
        when(iso, "isolate", "iso_val2").alias("iso_name"), when(iso, "position", "iso_val").alias("position"),
        "num_experiments",
    )


def lattice_counts(
    keyed: DataFrame,
    rx_opts: DataFrame,
    plasma_opts: DataFrame,
    donors: DataFrame,
    iso_opts: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Measures per (grouping set, group), on the compact group columns.

    A treatment sharing a popular antibody gains hundreds of shared-antibody
    labels, so those groups are first counted per member set and only then
    expanded to labels: results split cleanly by member set, so sample and
    experiment sums add up across the sets of a label, while studies and
    subjects keep their distinct keys through the expansion.
    """
    facts = keyed.select("ek", "ref_name", "sk", "n")
    rx_all = rx_opts.unionByName(plasma_opts.drop("subj_key", "subj_n")).distinct()
    # every (result, group) pair once: results are unique on their key, so
    # experiments add up directly; samples and studies go through distinct keys
    per_result = _with_article(facts.join(rx_all, "ek").join(iso_opts, "ek"))
    grouped = per_result.select(*_group(per_result), F.col("ref_name").alias("study"), "sk", "n")
    experiments = grouped.groupBy(*GROUP_COLS).agg(F.sum("n").alias("w")).select(
        *GROUP_COLS, F.lit("experiments").alias("m"), F.lit(None).cast("string").alias("k"), "w"
    )
    samples = grouped.select(*GROUP_COLS, F.lit("samples").alias("m"), F.col("sk").alias("k"), F.col("n").alias("w"))
    studies = grouped.select(
        *GROUP_COLS, F.lit("studies").alias("m"), F.col("study").alias("k"), F.lit(1).cast("bigint").alias("w")
    )
    # subjects: donors of the plasma dimension itself, or of the treatment when a
    # variant, signature or isolate is grouped without a plasma dimension; a
    # position by itself counts none
    own = _with_article(facts.join(plasma_opts, "ek").join(iso_opts, "ek"))
    through = _with_article(
        facts.join(rx_opts, "ek")
        .join(iso_opts.where(F.col("iso_dim").isin("variant", "isolate_agg", "isolate")), "ek")
        .join(donors, "ek")
    )
    subj = [F.lit("subjects").alias("m"), F.col("subj_key").alias("k"), F.col("subj_n").alias("w")]
    subjects = own.select(*_group(own), *subj).unionByName(through.select(*_group(through), *subj))
    keys = samples.unionByName(studies).unionByName(subjects).distinct()

    by_set = F.coalesce(F.col("rx_dim") == F.lit("antibody:any"), F.lit(False))
    additive = F.col("m") == F.lit("samples")
    set_sums = keys.where(by_set & additive).unionByName(experiments.where(by_set)).groupBy(
        *GROUP_COLS, "m"
    ).agg(F.sum("w").alias("w"))
    set_keys = keys.where(by_set & ~additive)
    label_sums = _relabel(set_sums, labels).groupBy(*GROUP_COLS, "m").agg(F.sum("w").alias("w")).select(
        *GROUP_COLS, "m", F.lit(None).cast("string").alias("k"), "w"
    )
    label_keys = _relabel(set_keys, labels).select(*GROUP_COLS, "m", "k", "w").distinct()
    rows = (
        keys.where(~by_set)
        .unionByName(experiments.where(~by_set))
        .unionByName(label_keys)
        .unionByName(label_sums)
    )

    def total(m: str) -> Column:
        return F.sum(F.when(F.col("m") == F.lit(m), F.col("w")))

    return rows.groupBy(*GROUP_COLS).agg(
        F.count(F.when(F.col("m") == F.lit("studies"), F.lit(1))).cast("bigint").alias("num_studies"),
        total("subjects").alias("num_subjects"),
        total("samples").alias("num_samples"),
        total("experiments").alias("num_experiments"),
    )


def describe(
    counts: DataFrame,
    cocktails: DataFrame,
    antibodies: DataFrame,
    variants: DataFrame,
    sig_dim: DataFrame,
    pair_signatures: DataFrame,
    isolates: DataFrame,
    displays: DataFrame,
) -> DataFrame:
    """Attach the descriptive columns of each group (orders, displays, variants)."""
    # Both label tables are bounded by the antibody catalog's combinations.
    label_order = cocktails.groupBy(F.col("antibody_names").alias("rx_val")).agg(
        F.max("antibody_order").alias("label_order")
    )
    ab_order = F.broadcast(antibodies.select(F.col("ab_name").alias("rx_val"), F.col("priority").alias("ab_order")))
    wt = F.broadcast(variants.select(F.col("var_name").alias("rx_val"), F.col("as_wildtype").alias("inf_wt")))
    sig = sig_dim.select(
        F.col("iso_aggkey").alias("sig_key"), "iso_agg_display", F.col("var_name").alias("sig_var"),
        "num_mutations",
    )
    spike = pair_signatures.where(F.col("gene") == F.lit("S")).select(
        F.col("control_iso_name").alias("iso_val"), F.col("iso_name").alias("iso_val2"),
        F.col("iso_aggkey").alias("pair_key"), F.col("num_mutations").alias("pair_num"),
    )
    tgt = isolates.select(F.col("iso_name").alias("iso_val2"), F.col("var_name").alias("tgt_var"))
    ctl = isolates.select(F.col("iso_name").alias("iso_val"), F.col("var_name").alias("ctl_var"))
    tgt_d = displays.select(F.col("iso_name").alias("iso_val2"), F.col("iso_display").alias("tgt_display"))
    ctl_d = displays.select(F.col("iso_name").alias("iso_val"), F.col("iso_display").alias("ctl_display"))

    rx, iso = F.col("rx_dim"), F.col("iso_dim")
    c = (
        counts.join(label_order, "rx_val", "left")
        .join(ab_order, "rx_val", "left")
        .join(wt, "rx_val", "left")
        .join(spike, ["iso_val", "iso_val2"], "left")
        .join(tgt, "iso_val2", "left")
        .join(ctl, "iso_val", "left")
        .join(tgt_d, "iso_val2", "left")
        .join(ctl_d, "iso_val", "left")
    )
    sig_key = F.when(iso == F.lit("isolate_agg"), F.col("iso_val")).when(iso == F.lit("isolate"), F.col("pair_key"))
    c = c.withColumn("sig_key", sig_key).join(sig, "sig_key", "left")
    is_iso = iso == F.lit("isolate")
    return c.select(
        "aggregate_by",
        "rx_type",
        "ref_name",
        F.when(rx.isin("antibody", "antibody:any"), F.col("rx_val")).when(
            rx == F.lit("antibody:indiv"), F.col("rx_val")).alias("antibody_names"),
        F.when(rx.isin("antibody", "antibody:any"), F.col("label_order")).when(
            rx == F.lit("antibody:indiv"), F.col("ab_order")).cast("int").alias("antibody_order"),
        F.when(rx == F.lit("vaccine"), F.col("rx_val")).alias("vaccine_name"),
        F.lit(None).cast("int").alias("vaccine_order"),
        F.when(rx == F.lit("infected_variant"),
               F.when(F.col("inf_wt") == F.lit(True), F.lit("Wild Type")).otherwise(F.col("rx_val"))
               ).alias("infected_var_name"),
        F.when(iso == F.lit("isolate_agg"),
               F.when(F.col("num_mutations") == 1, F.lit("indiv-mut")).otherwise(F.lit("combo-muts"))).when(
            is_iso, F.when(F.col("pair_num") == 1, F.lit("indiv-mut")).otherwise(F.lit("combo-muts"))
        ).alias("iso_type"),
        F.when(iso == F.lit("isolate_agg"), F.col("iso_val")).when(is_iso, F.col("pair_key")).alias("iso_aggkey"),
        F.when(iso.isin("isolate_agg", "isolate"), F.col("iso_agg_display")).alias("iso_agg_display"),
        F.when(iso == F.lit("variant"), F.col("iso_val")).when(
            iso == F.lit("isolate_agg"), F.col("sig_var")).when(is_iso, F.col("tgt_var")).alias("var_name"),
        F.when(is_iso, F.col("iso_val")).alias("control_iso_name"),
        F.when(is_iso, F.col("ctl_display")).alias("control_iso_display"),
        F.when(is_iso, F.col("ctl_var")).alias("control_var_name"),
        F.when(is_iso, F.col("iso_val2")).alias("iso_name"),
        F.when(is_iso, F.col("tgt_display")).alias("iso_display"),
        F.when(iso == F.lit("position"), F.col("iso_val")).alias("position"),
        "num_studies",
        "num_subjects",
        "num_samples",
        "num_experiments",
    )
