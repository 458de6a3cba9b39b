"""Leave-one-project-out Naive Bayes evaluation, at a cost that does not grow with the number of projects.

A held-out project's model is the global model minus that project's counts. The two differ only in
the project's own terms, which are also the only terms that its documents can be scored on. Each such
term therefore needs one removal from the global vocabulary and at most one insertion, with the
remaining counts from the other projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
)

from bugsift.functions.counting import weighted_count_if, total
from bugsift.models.naive_bayes import CLASSES, log_weight, with_prediction
from bugsift.operators.metrics import metrics_report
from bugsift.operators.ordering import running_totals
from bugsift.operators.relational import broadcast_if_small, sum_per_key, union_all
from bugsift.operators.vocabulary import (
    MAX_TERMS,
    MIN_DOCUMENTS,
    sum_term_weights,
    term_statistics,
    vocabulary_order,
)
from bugsift.sources.workspace import checkpoint

MASS_COLUMNS = ("terms", "bug_count", "nug_count")
STAT_COLUMNS = ("doc_count", "total_count", "bug_count", "nug_count")


def _compute_vocabulary_changes(
    project_stats: DataFrame, global_stats: DataFrame, min_df: int
) -> DataFrame:
    """Return each project's removals and insertions. Removals negate ``MASS_COLUMNS`` but not ``total_count``."""
    joined_df = project_stats.select(
        "project", "term", struct(*STAT_COLUMNS).alias("own")
    ).join(global_stats, "term")
    remaining = {name: col(name) - col(f"own.{name}") for name in STAT_COLUMNS} | {
        "terms": col("terms")
    }
    removal = struct(
        "total_count", *((-col(name)).alias(name) for name in MASS_COLUMNS)
    )
    insertion = struct(
        *(remaining[name].alias(name) for name in ("total_count", *MASS_COLUMNS))
    )
    changes = when(
        remaining["doc_count"] >= min_df, array(removal, insertion)
    ).otherwise(array(removal))
    return joined_df.select("project", "term", inline(changes))


def _rank_with_global_terms(changes: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Rank changes and global terms together, with running totals of the global terms' ``MASS_COLUMNS``.

    Global terms have a null ``project``, and each sorts after its own removals.
    """
    global_terms = global_stats.select(
        "term",
        "total_count",
        *(col(name).alias(f"listed_{name}") for name in MASS_COLUMNS),
    )
    order = [*vocabulary_order(), asc_nulls_last("project")]
    totals = {f"ahead_{name}": f"listed_{name}" for name in MASS_COLUMNS}
    return checkpoint(running_totals(union_all(global_terms, changes), order, totals))


def _apply_vocabulary_limit(
    ranked_df: DataFrame, projects: DataFrame, term_count: int, max_terms: int
) -> tuple[DataFrame, DataFrame]:
    """Return the changes within each project's vocabulary limit and the global totals they apply to.

    A change's rank within a project is the number of global terms before it plus the net effect of
    that project's earlier changes. The net effect of the changes within the limit then determines
    the project's cutoff in the global ranking.
    """
    is_change = col("project").isNotNull()
    shifted_df = running_totals(
        ranked_df.filter(is_change), vocabulary_order(), {"shift": "terms"}, ["project"]
    )
    rank = coalesce("ahead_terms", lit(0)) + col("shift") - col("terms")
    applied_changes = checkpoint(
        shifted_df.filter(rank < max_terms).select("project", "term", *MASS_COLUMNS)
    )
    cutoff = least(lit(term_count), max_terms - total("terms")).alias("terms")
    cutoffs = union_all(projects, applied_changes).groupBy("project").agg(cutoff)
    prefix_sums = ranked_df.filter(~is_change).select(
        *(col(f"ahead_{name}").alias(name) for name in MASS_COLUMNS)
    )
    return applied_changes, cutoffs.join(prefix_sums, "terms")


def _score_documents(
    documents: DataFrame, insertions: DataFrame, models: DataFrame, max_rows: int
) -> DataFrame:
    """Score documents using their project's inserted terms and its class counts and ``MASS_COLUMNS`` in ``models``."""
    term_counts = insertions.select(
        "project", "term", struct("bug_count", "nug_count").alias("mass")
    )
    weights = [
        log_weight(col(f"mass.{name}_count"), col(f"{name}_count"), col("terms")).alias(
            name
        )
        for name in CLASSES
    ]
    weights_df = term_counts.join(models, "project").select("project", "term", *weights)
    sums_df = sum_term_weights(
        documents.select("project", "label", "copies", "stems"),
        weights_df,
        ["project"],
        max_rows,
    )
    train_rows = col("bugs") + col("nugs")
    scores = {
        f"score_{name}": log_weight(col(f"{name}s"), train_rows, lit(2)) + col(name)
        for name in CLASSES
    }
    sizes = {"train_rows": train_rows, "vocabulary_size": col("terms")}
    return with_prediction(sums_df.join(models, "project").withColumns(scores | sizes))


def leave_one_project_out(
    documents: DataFrame, min_df: int = MIN_DOCUMENTS, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Evaluate each ``project`` with a vocabulary and a model (add-one smoothing) fitted on all other projects.

    ``documents`` is read three times, so it should be cached. The number of projects may be large.
    """
    bugs, nugs = (weighted_count_if(col("label") == label) for label in (1, 0))
    class_counts = checkpoint(
        documents.groupBy("project").agg(bugs.alias("bugs"), nugs.alias("nugs"))
    )
    project_stats = checkpoint(term_statistics(documents, ["project"]))
    eligible_terms = sum_per_key(project_stats.drop("project"), ["term"]).filter(
        col("doc_count") >= min_df
    )
    global_stats = checkpoint(eligible_terms.withColumn("terms", lit(1).cast("long")))
    counts_df = union_all(
        class_counts.withColumn("projects", lit(1)),
        global_stats,
        project_stats.select(lit(1).alias("own_terms")),
    )
    totals = counts_df.agg(
        *(
            total(name).alias(name)
            for name in ("projects", "own_terms", "bugs", "nugs", *MASS_COLUMNS)
        )
    ).first()

    changes = _compute_vocabulary_changes(project_stats, global_stats, min_df)
    if totals.terms <= max_terms:
        base_df = class_counts.select(
            "project", *(lit(totals[name]).alias(name) for name in MASS_COLUMNS)
        )
    else:
        ranked_df = _rank_with_global_terms(changes, global_stats)
        changes, base_df = _apply_vocabulary_limit(
            ranked_df, class_counts.select("project"), totals.terms, max_terms
        )
    train_counts = class_counts.withColumns(
        {name: totals[name] - col(name) for name in ("bugs", "nugs")}
    )
    models = checkpoint(
        sum_per_key(
            union_all(train_counts, base_df, changes.select("project", *MASS_COLUMNS)),
            ["project"],
        )
    )

    insertions = changes.filter(col("terms") > 0)
    scored_df = _score_documents(
        documents,
        insertions,
        broadcast_if_small(models, totals.projects),
        totals.own_terms,
    )
    return metrics_report(
        scored_df,
        ["project", "train_rows", "vocabulary_size"],
        {"auc_margin": "margin"},
    )
