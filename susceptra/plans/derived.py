"""The dependency graph of derived tables, built lazily from one table folder.

``Derived(spark, root)`` exposes every intermediate table as a cached property
holding a lazy DataFrame.  Properties are built on first use, so a job only
plans what it needs, and tables shared by several outputs (cleaned potency,
plasma timelines, linked results) are planned once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, drugs, facets, lattice, lineages, potency_sets, resistance, signatures, susceptibility, timeline, views
from ..sources.tables import StudyTables


class Derived:
    def __init__(self, spark: SparkSession, root: str, ignored=None, ranges=None):
        self.spark = spark
        self.root = root
        self.t = StudyTables(spark, root)
        self._ignored_rows = ignored
        self._range_rows = ranges

    # -- parameters -------------------------------------------------------
    @cached_property
    def ignored(self) -> DataFrame:
        return signatures.mutation_list(self.spark, self._ignored_rows)

    @cached_property
    def ranges(self) -> DataFrame:
        return signatures.range_list(self.spark, self._range_rows)

    @cached_property
    def for_counts(self) -> Derived:
        """The same tables from measurements without section and date, for jobs that show neither: less is shuffled."""
        slim = Derived(self.spark, self.root, self._ignored_rows, self._range_rows)
        slim.potency = self.potency.withColumns({"section": F.lit(None).cast("string"), "date_added": F.lit(None).cast("date")})
        return slim

    # -- cleaned inputs ---------------------------------------------------
    @cached_property
    def potency(self) -> DataFrame:
        return clean.clean_potency(self.t.rx_potency)

    @cached_property
    def isolates(self) -> DataFrame:
        return clean.clean_isolates(self.t.isolates)

    @cached_property
    def mutations(self) -> DataFrame:
        return clean.clean_mutations(self.t.isolate_mutations)

    @cached_property
    def plasma(self) -> DataFrame:
        return clean.clean_plasma(self.t.subject_plasma)

    @cached_property
    def infections(self) -> DataFrame:
        return clean.clean_infections(self.t.subject_infections)

    @cached_property
    def vaccinations(self) -> DataFrame:
        return clean.clean_vaccinations(self.t.subject_vaccines)

    @cached_property
    def samples(self) -> DataFrame:
        return clean.clean_subject_isolates(self.t.subject_isolates)

    @cached_property
    def treatments(self) -> DataFrame:
        return clean.derive_treatments(self.t.rx_antibodies, self.t.subject_plasma)

    @cached_property
    def reported(self) -> DataFrame:
        return clean.clean_reported_folds(self.t.rx_fold)

    # -- timelines --------------------------------------------------------
    @cached_property
    def timelines(self) -> DataFrame:
        return timeline.plasma_timelines(self.plasma, self.infections, self.vaccinations)

    @cached_property
    def cp(self) -> DataFrame:
        return timeline.convalescent_plasma(self.timelines)

    @cached_property
    def vp(self) -> DataFrame:
        return timeline.vaccinee_plasma(self.timelines)

    @cached_property
    def plasma_details(self) -> DataFrame:
        return views.plasma_details(self.cp, self.vp, self.t.variants)

    @cached_property
    def emergent(self) -> DataFrame:
        return timeline.emergent_mutations(self.samples, self.mutations, self.infections)

    # -- susceptibility ---------------------------------------------------
    @cached_property
    def iso_wt(self) -> DataFrame:
        return susceptibility.wildtype_isolates(self.t.isolates, self.t.variants)

    @cached_property
    def preferred(self) -> DataFrame:
        # read by the linked results, the cohort results and their checks
        return self.checkpointed(susceptibility.preferred_controls(
            self.potency, susceptibility.plasma_infections(self.cp, self.vp), self.iso_wt
        ))

    @cached_property
    def linked(self) -> DataFrame:
        return susceptibility.linked_results(self.potency, self.t.ref_isolate_pairs, self.preferred)

    @cached_property
    def types(self) -> DataFrame:
        return susceptibility.treatment_types(self.t.rx_antibodies, self.cp, self.vp, self.treatments)

    @cached_property
    def linked_classified(self) -> DataFrame:
        # summaries, signatures and evidence read these several times each
        return self.checkpointed(susceptibility.linked_results(self.potency, self.t.ref_isolate_pairs, self.preferred, self.types))

    def _linked_with(self, *columns: str) -> DataFrame:
        """Linked results with these columns besides their key, from the whole results if those are written already."""
        if "linked_classified" in self.__dict__:
            return self.linked_classified
        types = self.types if "rx_type" in columns else None
        return self.checkpointed(susceptibility.linked_results(self.potency, self.t.ref_isolate_pairs, self.preferred, types, columns=list(columns)))

    @cached_property
    def linked_folds(self) -> DataFrame:
        """What summaries and evidence need of linked results, written once without potencies and sections."""
        return self._linked_with("rx_group", "rx_type", "fold_cmp", "fold", "ineffective", "cumulative_count")

    @cached_property
    def measured_pairs(self) -> DataFrame:
        """The keys of linked results, which tell the measured isolate pairs."""
        return self.linked_folds if "linked_folds" in self.__dict__ else self._linked_with()

    @cached_property
    def groups(self) -> DataFrame:
        return susceptibility.cohort_keys(self.cp, self.vp)

    @cached_property
    def unlinked(self) -> DataFrame:
        # read three times by the cohort results, again by coverage checks and views
        return self.checkpointed(susceptibility.unlinked_measurements(
            self.potency, self.t.ref_isolate_pairs, self.t.subject_plasma, self.groups
        ))

    @cached_property
    def cohort(self) -> DataFrame:
        # unlinked measurements hold every assay of their treatment and isolate, so all others need no reading
        return susceptibility.cohort_results(
            self.unlinked, self.t.ref_isolate_pairs, self.unlinked, self.preferred
        )

    @cached_property
    def all_results(self) -> DataFrame:
        """Linked and cohort results before inactive antibodies are dropped."""
        return self.linked_classified.unionByName(
            self.cohort.select(*susceptibility.SUSC_COLUMNS)
        )

    @cached_property
    def active_linked(self) -> DataFrame:
        return susceptibility.drop_inactive_antibodies(self.linked_folds)

    @cached_property
    def susc_results(self) -> DataFrame:
        return susceptibility.drop_inactive_antibodies(self.all_results)

    @cached_property
    def treatment_kinds(self) -> DataFrame:
        """The type of each treatment with its antibodies or its donors' infection and vaccine."""
        details = views.treatment_details(self.cocktails, self.plasma_details)
        return self.types.join(details, ["ref_name", "rx_name", "rx_type"], "left")

    @cached_property
    def published_results(self) -> DataFrame:
        """All results: linked, cohort and reported ones, without inactive antibodies."""
        reported = susceptibility.reported_results(self.reported, self.types, self.t.drug_treatments)
        return self.susc_results.unionByName(susceptibility.drop_inactive_antibodies(reported))

    # -- signatures and labels --------------------------------------------
    @cached_property
    def signatures(self) -> DataFrame:
        return signatures.mutation_signature(self.mutations, self.ignored, self.ranges)

    @cached_property
    def pair_signatures(self) -> DataFrame:
        return signatures.isolate_pair_signatures(self.measured_pairs, self.signatures)

    @cached_property
    def signature_dim(self) -> DataFrame:
        return signatures.signature_dimension(
            self.pair_signatures, self.mutations, self.t.isolates, self.ignored
        )

    @cached_property
    def displays(self) -> DataFrame:
        return signatures.mutation_display(self.t.isolates, self.mutations)

    @cached_property
    def subjects(self) -> DataFrame:
        return clean.derive_subjects(self.plasma, self.samples)

    @cached_property
    def any_labels(self) -> DataFrame:
        return signatures.cocktail_any_labels(self.t.rx_antibodies, self.cocktails)

    @cached_property
    def members(self) -> DataFrame:
        return signatures.antibody_members(self.t.rx_antibodies)

    @cached_property
    def cocktails(self) -> DataFrame:
        return signatures.cocktail_names(self.t.rx_antibodies, self.t.antibodies)

    # -- resistance -------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return resistance.antibody_panel(self.t.antibodies)

    @cached_property
    def spike_single(self) -> DataFrame:
        return resistance.single_agent_results(
            self.active_linked, self.members, self.panel, self.signatures, "S"
        )

    @cached_property
    def spike_fold(self) -> DataFrame:
        return resistance.median_fold(self.spike_single, self.mutations, "S")

    @cached_property
    def spike_invivo(self) -> DataFrame:
        return resistance.invivo_counts(self.emergent, "S")

    @cached_property
    def spike_calls(self) -> DataFrame:
        return resistance.call_resistance(self.spike_fold, self.ignored, resistance.SPIKE_PROFILE)

    @cached_property
    def drug_folds(self) -> DataFrame:
        """Linked and reported folds, written once for all evidence on drugs."""
        return self.checkpointed(drugs.measured_folds(self.linked_folds, self.reported))

    @cached_property
    def single_drug_folds(self) -> DataFrame:
        return drugs.single_drug_folds(self.drug_folds, self.t.drug_treatments, self.t.rx_antibodies)

    @cached_property
    def drug_evidence(self) -> DataFrame:
        """Evidence on mutations in drug targets, written once: calls and reports read it again."""
        single = drugs.on_single_mutations(self.single_drug_folds, self.signatures, self.mutations)
        return self.checkpointed(drugs.evidence(single, drugs.selections(self.t.drug_treatments), self.emergent_after_drug, self.t.reference_residues))

    @cached_property
    def emergent_after_drug(self) -> DataFrame:
        return drugs.after_panel_drug(self.emergent, drugs.drug_starts(self.t.drug_treatments))

    @cached_property
    def drug_calls(self) -> DataFrame:
        return drugs.drug_calls(self.drug_evidence, self.ignored)

    @cached_property
    def fitness(self) -> DataFrame:
        return resistance.median_fitness(self.drug_folds.where("kinetics"), self.signatures, self.mutations)

    @cached_property
    def consensus(self) -> tuple[DataFrame, DataFrame]:
        return lineages.variant_consensus(self.t.variants, self.t.lineages)

    @cached_property
    def consensus_flags(self) -> DataFrame:
        """Called mutations in the consensus of a variant that is not wild type, or in a drug's binding pocket."""
        calls = self.checkpointed(self.spike_calls.unionByName(self.drug_calls))
        named = lineages.consensus_flags(calls, self.consensus[0], self.t.variants.where("not as_wildtype"))
        return named.unionByName(resistance.pocket_flags(calls, drugs.pockets(self.t.reference_residues)))

    # -- summary lattice and facets --------------------------------------
    @cached_property
    def lattice_inputs(self) -> dict[str, DataFrame]:
        """What every grouping of results reads, each written once."""
        save = self.checkpointed
        keyed = save(lattice.keyed_results(self.susc_results))
        pairs = save(signatures.isolate_pair_signatures(keyed, self.signatures))
        sig_dim = save(signatures.signature_dimension(pairs, self.mutations, self.t.isolates, self.ignored))
        members = lattice.group_members(keyed, self.unlinked)
        sets = save(lattice.member_sets(self.t.rx_antibodies))
        return {
            "keyed": keyed, "pairs": pairs, "sig_dim": sig_dim, "members": members,
            "rx": save(lattice.treatment_options(keyed, sets, self.t.rx_antibodies, self.t.antibodies, self.cocktails)),
            "plasma": save(lattice.plasma_options(keyed, members, self.cp, self.vp, self.subjects, self.t.variants)),
            "virus": save(lattice.virus_options(keyed, pairs, sig_dim, self.t.isolates)),
            "labels": save(lattice.set_labels(sets, self.cocktails)),
        }

    @cached_property
    def lattice(self) -> DataFrame:
        """The summary lattice."""
        i = self.lattice_inputs
        donors = self.checkpointed(lattice.plasma_donors(i["keyed"], i["members"], self.plasma, self.subjects))
        counts = lattice.lattice_counts(i["keyed"], i["rx"], i["plasma"], donors, i["virus"], i["labels"])
        return lattice.describe(
            counts, self.cocktails, self.t.antibodies, self.t.variants, i["sig_dim"],
            i["pairs"], self.t.isolates, self.displays,
        )

    @cached_property
    def potency_lattice(self) -> DataFrame:
        """The optional grouping sets by potency type and unit."""
        key = ["ref_name", "rx_group", "rx_name", "rx_type", "control_iso_name", "iso_name", "potency_type", "assay_name", "potency_unit"]
        count = F.coalesce(F.col("cumulative_count"), F.lit(1)).cast("bigint").alias("n")
        results = self.checkpointed(self.susc_results.select(F.monotonically_increasing_id().alias("id"), *key, count))
        classes = views.isolate_classes(self.t.isolates, self.t.variants)
        rows = views.with_treatment_details(potency_sets.measured_members(results, self.unlinked), self.cocktails, self.plasma_details, classes)
        spike = self.signatures.where("gene = 'S'").select("iso_name", "iso_aggkey")
        infected = F.when(F.col("rx_type") == "conv-plasma", F.col("infected_var_name"))
        return potency_sets.count_sets(rows.join(spike, "iso_name", "left").withColumns({"study": F.col("ref_name"), "infected_var_name": infected}))

    def grouping_set(self, article: bool, treatment: str | None, virus: str | None) -> DataFrame:
        """One grouping set of the summary lattice; only the options of its dimensions are worked out."""
        if treatment not in (None, *lattice.TREATMENT_DIMS) or virus not in (None, *lattice.VIRUS_DIMS):
            raise ValueError(f"no such dimensions: {treatment}, {virus}")
        keyed = self.checkpointed(lattice.keyed_results(self.susc_results))
        pairs = self.checkpointed(signatures.isolate_pair_signatures(keyed, self.signatures))
        sig_dim = self.checkpointed(signatures.signature_dimension(pairs, self.mutations, self.t.isolates, self.ignored))
        members = lattice.group_members(keyed, self.unlinked)
        sets = lattice.member_sets(self.t.rx_antibodies)
        chosen = F.col("rx_dim").eqNullSafe(F.lit(treatment))
        counts = lattice.lattice_counts(
            keyed, lattice.treatment_options(keyed, sets, self.t.rx_antibodies, self.t.antibodies, self.cocktails).where(chosen),
            lattice.plasma_options(keyed, members, self.cp, self.vp, self.subjects, self.t.variants).where(chosen),
            lattice.plasma_donors(keyed, members, self.plasma, self.subjects),
            lattice.virus_options(keyed, pairs, sig_dim, self.t.isolates).where(F.col("iso_dim").eqNullSafe(F.lit(virus))), lattice.set_labels(sets, self.cocktails),
        )
        counts = counts.where(F.col("ref_name").isNotNull() if article else F.col("ref_name").isNull())
        return lattice.describe(counts, self.cocktails, self.t.antibodies, self.t.variants, sig_dim, pairs, self.t.isolates, self.displays)

    @cached_property
    def facet_groups(self) -> DataFrame:
        """Experiments per group, the part of the lattice that facets need, written once."""
        i = self.lattice_inputs
        counts = lattice.experiment_counts(i["keyed"], i["rx"], i["plasma"], i["virus"], i["labels"])
        return self.checkpointed(lattice.facet_groups(counts, self.cocktails, self.t.antibodies, self.t.variants))

    @cached_property
    def facet_filters(self) -> DataFrame:
        return facets.facet_filters(self.facet_groups)

    @cached_property
    def facet_counts(self) -> DataFrame:
        return facets.facet_counts(facets.facet_entries(self.facet_groups))

    def checkpointed(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a shared intermediate: write it once to the shared folder, read it back.

        The folder comes from ``spark.checkpoint.dir``, which on a cluster names
        storage every executor reaches, so a lost executor costs no recompute of
        the plan behind it.  Writing Parquet computes the input once (an RDD
        checkpoint would compute it twice unless cached).
        """
        from ..session import new_output_dir, shuffle_files_removed

        out = new_output_dir(self.spark, "stage")
        with shuffle_files_removed(self.spark):
            df.write.mode("errorifexists").parquet(out)
        return self.spark.read.parquet(out)
