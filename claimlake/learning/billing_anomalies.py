"""Rank providers for audit by how far their billing exceeds the baseline.

Five signals are measured per provider against baselines computed from all claims:

* ``charges``: the allowed charge relative to the typical charge for the same procedure;
* ``procedure_mix``: how concentrated the provider's procedure mix is, relative to those procedures' overall share;
* ``services_per_patient``: the number of services billed per patient;
* ``repeat_billing``: how often a service is billed under more than one claim ID;
* ``hospital_payments``: payments for attended stays, relative to the typical payment for the diagnosis-related group.

Providers with few claims are shrunk towards the baseline, so a single unusual claim cannot dominate the ranking.
Signals are standardized by their median and upper spread across providers, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline_outer,
    lit,
    ln,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimlake.analytics.providers import SERVICE_KEY
from claimlake.functions import all_present, record
from claimlake.operators.joins import lookup, union_all
from claimlake.operators.ranking import add_global_rank
from claimlake.session import materialize

SIGNALS = (
    "charges",
    "procedure_mix",
    "services_per_patient",
    "repeat_billing",
    "hospital_payments",
)

# Number of observations at which a provider's deviation from the baseline is shrunk by half.
SHRINKAGE_OBSERVATIONS = 10

# Z-score of the 95th percentile of a normal distribution.
NORMAL_P95 = 1.645


def rank_billing_anomalies(claim_lines: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Return every billing or attending provider with an ``audit_rank``, anomaly score, ``main_signal`` and z-scores.

    The score is the L2 norm of the positive z-scores only, since billing below the baseline does not warrant an audit.
    """
    services = materialize(_deduplicate_services(claim_lines), "services")
    signals = union_all(
        [
            _compute_procedure_signals(services),
            _compute_patient_signals(services),
            _compute_hospital_signals(inpatient),
        ]
    )
    z = col("z")
    providers = (
        _compute_z_scores(materialize(signals, "billing-evidence"))
        .groupBy("provider_npi")
        .agg(
            F.round(sqrt(F.sum(greatest(z, lit(0.0)) ** 2)), 4).alias("anomaly_score"),
            when(F.max(z) > 0, F.max(struct(z, "signal"))["signal"]).alias(
                "main_signal"
            ),
            *(
                F.sum(when(col("signal") == name, z).otherwise(0.0)).alias(f"{name}_z")
                for name in SIGNALS
            ),
        )
    )
    return add_global_rank(
        providers, [desc("anomaly_score"), "provider_npi"]
    ).withColumnRenamed("rank", "audit_rank")


def _deduplicate_services(claim_lines: DataFrame) -> DataFrame:
    """Return one row per service, with the log of its highest charge and whether it has multiple claim IDs."""
    id_hash = xxhash64("claim_id")
    return (
        claim_lines.filter(col("provider_npi").isNotNull())
        .groupBy(SERVICE_KEY)
        .agg(
            ln(F.max("allowed_charge_amt")).alias("log_charge"),
            (F.min(id_hash) < F.max(id_hash)).alias("repeated"),
        )
    )


def _aggregate_signals(df: DataFrame, **signals: tuple[Column, Column]) -> DataFrame:
    """Aggregate to one row per provider and signal, with the ``observations`` count and the ``measured`` sum."""
    entries = (
        record(
            signal=lit(name),
            observations=observations,
            measured=coalesce(measured.cast("double"), lit(0.0)),
        )
        for name, (observations, measured) in signals.items()
    )
    providers = df.groupBy("provider_npi").agg(array(*entries).alias("entries"))
    return providers.select("provider_npi", inline_outer("entries"))


def _compute_procedure_signals(services: DataFrame) -> DataFrame:
    procedure_mix = (
        services.filter(col("procedure_code").isNotNull())
        .groupBy("provider_npi", "procedure_code")
        .agg(
            count("*").alias("billed"),
            count("log_charge").alias("charged"),
            F.sum("log_charge").alias("logs"),
        )
    )
    procedure_mix = materialize(procedure_mix, "procedure-mix")
    total_services = procedure_mix.agg(F.sum("billed")).first()[0] or 1
    baselines = procedure_mix.groupBy("procedure_code").agg(
        (F.sum("billed") / total_services).alias("usual_share"),
        try_divide(F.sum("logs"), F.sum("charged")).alias("usual_log"),
    )
    # Per service: the probability that another service by this provider shares its procedure, minus the overall rate.
    service_count = col("billed").cast("double")
    concentration_sum = try_divide(
        F.sum(service_count * (service_count - 1)), F.sum(service_count) - 1
    )
    observations = when(F.sum("billed") > 1, F.sum("billed")).otherwise(0)
    return _aggregate_signals(
        lookup(procedure_mix, baselines, "procedure_code"),
        charges=(
            F.sum("charged"),
            F.sum(col("logs") - col("charged") * col("usual_log")),
        ),
        procedure_mix=(
            observations,
            concentration_sum - F.sum(service_count * col("usual_share")),
        ),
    )


def _compute_patient_signals(services: DataFrame) -> DataFrame:
    has_complete_key = all_present(*SERVICE_KEY)
    service_counts = services.groupBy("provider_npi", "patient_id").agg(
        count("*").alias("billed"),
        count_if(has_complete_key).alias("identified"),
        count_if(has_complete_key & col("repeated")).alias("repeated"),
    )
    return _aggregate_signals(
        service_counts,
        services_per_patient=(count("*"), F.sum(ln("billed"))),
        repeat_billing=(F.sum("identified"), F.sum("repeated")),
    )


def _compute_hospital_signals(inpatient: DataFrame) -> DataFrame:
    baselines = inpatient.groupBy("drg_code").agg(
        avg(ln("payment_amt")).alias("usual_log")
    )
    claims = inpatient.withColumnRenamed(
        "attending_physician_npi", "provider_npi"
    ).filter(all_present("provider_npi"))
    excess = ln("payment_amt") - col("usual_log")
    return _aggregate_signals(
        lookup(claims, baselines, "drg_code"),
        hospital_payments=(count(excess), F.sum(excess)),
    )


def _compute_z_scores(signals: DataFrame) -> DataFrame:
    """Compute a robust z-score per provider and signal. The broadcast baselines and scales have one row per signal."""
    observations = col("observations")
    baselines = signals.groupBy("signal").agg(
        try_divide(F.sum("measured"), F.sum(observations)).alias("norm")
    )
    excess = (col("measured") - observations * col("norm")) / (
        observations + SHRINKAGE_OBSERVATIONS
    )
    deviations = signals.join(broadcast(baselines), "signal").withColumn(
        "excess", when(observations > 0, excess)
    )

    quantiles = percentile_approx("excess", [0.5, 0.95])
    # The upper spread is zero when nearly all providers are identical, so floor it at half the standard deviation.
    spread = greatest(
        (quantiles[1] - quantiles[0]) / NORMAL_P95, stddev_pop("excess") / 2, lit(1e-6)
    )
    scales = deviations.groupBy("signal").agg(
        quantiles[0].alias("median"), spread.alias("spread")
    )
    z = coalesce(F.round((col("excess") - col("median")) / col("spread"), 4), lit(0.0))
    return deviations.join(broadcast(scales), "signal").select(
        "provider_npi", "signal", z.alias("z")
    )
