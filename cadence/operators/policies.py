"""Policy term analytics: cancellations and renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.periods import window_for
from cadence.functions.text import normalized


def policy_cancellations_report(policies: DataFrame, holders: DataFrame, schedule: str, as_of) -> DataFrame:
    """Policy terms cancelled inside the schedule's window for ``as_of``, with
    the holder's name (NULL when the holder is missing)."""
    window = window_for(schedule, F.to_date(F.lit(str(as_of))))
    cancelled = policies.where((normalized("status") == "cancelled")
                               & (F.col("cancel_ts") >= window["start_time"])
                               & (F.col("cancel_ts") < window["end_exclusive"]))
    return (cancelled.join(holders.select("policyholder_id", "full_name"), "policyholder_id", "left")
            .select(F.col("policyholder_id").alias("customer_id"),
                    F.col("full_name").alias("customer_name"),
                    "policy_id", "policy_number",
                    F.col("cancel_ts").alias("cancelled_at"),
                    "cancel_reason", "written_premium"))


def policy_renewal_chains(policies: DataFrame) -> DataFrame:
    """First term, position and start of the renewal chain of every term.

    Links are followed by pointer doubling: each round replaces every term's
    pointer by its pointer's pointer and adds the hop counts, so a chain of
    length ``n`` resolves in about ``log2(n)`` joins, each joining only the
    terms not yet resolved. A chain ends at a term
    whose prior is NULL or missing from ``policies``. Terms on or leading into
    a cycle never resolve and get NULLs. Each round is checkpointed to the
    shared checkpoint folder so the lineage stays short.
    """
    from cadence.session import ensure_checkpoint_dir

    spark = policies.sparkSession
    ensure_checkpoint_dir(spark)
    terms = policies.select("policy_id", "prior_policy_id", "effective_date").dropDuplicates(["policy_id"])
    known = terms.select(F.col("policy_id").alias("prior_policy_id"), F.lit(True).alias("_known"))
    linked = terms.join(known, "prior_policy_id", "left")
    is_first = F.col("prior_policy_id").isNull() | F.col("_known").isNull()
    # ptr: the term reached so far; hops: links walked; done: ptr is a first term.
    state = linked.select("policy_id",
                          F.when(is_first, F.col("policy_id")).otherwise(F.col("prior_policy_id")).alias("ptr"),
                          F.when(is_first, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
                          is_first.alias("first")).checkpoint()
    firsts = state.where("first").select(F.col("policy_id").alias("ptr"), F.lit(True).alias("_at_first"))
    state = state.join(firsts, "ptr", "left") \
        .select("policy_id", "ptr", "hops", F.coalesce("_at_first", F.lit(False)).alias("done")).checkpoint()
    # Resolved terms keep their pointer; each round joins only the terms
    # still walking, so the join shrinks as chains resolve and adaptive
    # execution can broadcast the walking side once it is small.
    done = state.where("done")
    walking = state.where(~F.col("done"))
    remaining = walking.count()
    while remaining:
        lookup = done.unionByName(walking).select(
            F.col("policy_id").alias("_p"), F.col("ptr").alias("_pptr"),
            F.col("hops").alias("_phops"), F.col("done").alias("_pdone"))
        stepped = walking.join(lookup, walking["ptr"] == lookup["_p"], "left").select(
            "policy_id",
            F.col("_pptr").alias("ptr"),
            (F.col("hops") + F.col("_phops")).alias("hops"),
            F.coalesce(F.col("_pdone"), F.lit(False)).alias("done")).checkpoint()
        finished = stepped.where("done")
        walking = stepped.where(~F.col("done"))
        now = walking.count()
        done = done.unionByName(finished)
        if now == remaining:  # only terms on or before cycles are left
            break
        remaining = now
    state = done.unionByName(walking)
    starts = terms.select(F.col("policy_id").alias("ptr"), F.col("effective_date").alias("_start"))
    return (state.join(starts, "ptr", "left")
            .select("policy_id",
                    F.when(F.col("done"), F.col("ptr")).alias("first_policy_id"),
                    F.when(F.col("done"), F.col("hops") + 1).cast("int").alias("term_number"),
                    F.when(F.col("done"), F.col("_start")).alias("chain_start")))
