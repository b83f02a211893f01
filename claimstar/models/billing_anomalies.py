"""Score how far each provider's billing deviates from its peers (providers in the same specialty).

Baselines weight every provider equally and are mostly medians, so neither a very large provider
nor a few outliers can skew them. A baseline estimated from few providers is shrunk towards a broader
one: a procedure's towards its category, and a specialty's towards all providers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from claimstar.operators.combine import splittable_join
from claimstar.operators.ranking import rank_descending
from claimstar.runtime.scratch import materialize
from claimstar.sources.source import Source

# Weight of the broader baseline, as a pseudo-count of providers per specialty and per procedure.
PRIOR_PEERS = 4
PRIOR_BILLERS = 0.1
# Each signal is shrunk towards 0 as if the provider had also billed this many typical lines.
PRIOR_LINES = 50
# Lower bound on the z-score denominator, so that near-identical peers do not amplify noise.
MIN_SPREAD = 0.05

SIGNALS = ("price", "intensity", "mix")
QUARTILES = [0.25, 0.5, 0.75]


def score_billing_anomalies(source: Source) -> DataFrame:
    """Score and rank every provider with at least one billed line.

    ``price_ratio`` compares its unit prices with the baseline for the same procedures and claim
    type. ``intensity_ratio`` compares how expensive its procedures are with those its peers bill
    in the same categories, which detects upcoding. ``mix_divergence`` is a smoothed KL divergence
    of its procedure category mix from its peers'. Each is converted to a robust z-score within the
    peer group; ``anomaly_score`` is their Euclidean norm and ``main_signal`` names the largest.
    """
    signals = materialize(
        _compute_signals(_aggregate_billed_procedures(source)), "billing-signals"
    )
    global_quartiles = signals.agg(
        *(percentile_approx(signal, QUARTILES).alias(signal) for signal in SIGNALS)
    ).first()
    peer_quartiles = signals.groupBy("peer_group").agg(
        expr("count(*) AS peer_count"),
        *(
            percentile_approx(signal, QUARTILES).alias(f"{signal}_q")
            for signal in SIGNALS
        ),
    )

    def quartile_expr(signal: str, index: int) -> str:
        global_quartile = (global_quartiles[signal] or [0.0] * len(QUARTILES))[index]
        return _shrinkage_expr(
            f"{signal}_q[{index}]", f"{global_quartile!r}D", "peer_count", PRIOR_PEERS
        )

    def z_score_expr(signal: str) -> str:
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        spread = f"greatest(({quartile_expr(signal, 2)} - {quartile_expr(signal, 0)}) / 1.349, {MIN_SPREAD})"
        return f"({signal} - {quartile_expr(signal, 1)}) / {spread}"

    # Price and intensity are two-sided. Mix is one-sided, since unusually low divergence is not an anomaly.
    scored = (
        splittable_join(signals, peer_quartiles, ["peer_group"])
        .selectExpr(
            "*",
            f"abs({z_score_expr('price')}) AS price_z",
            f"abs({z_score_expr('intensity')}) AS intensity_z",
            f"greatest({z_score_expr('mix')}, 0) AS mix_z",
        )
        .selectExpr(
            "provider_id",
            "peer_group",
            "peer_count",
            "line_count",
            "exp(price) AS price_ratio",
            "exp(intensity) AS intensity_ratio",
            "mix AS mix_divergence",
            """CASE greatest(price_z, intensity_z, mix_z)
                WHEN 0 THEN 'none' WHEN price_z THEN 'price' WHEN intensity_z THEN 'intensity' ELSE 'mix'
            END AS main_signal""",
            "round(hypot(price_z, hypot(intensity_z, mix_z)), 6) AS anomaly_score",
        )
    )
    return rank_descending(scored, [], "anomaly_score").selectExpr(
        *scored.columns, "rank AS anomaly_rank"
    )


def _shrinkage_expr(
    estimate: str, prior: str, n_providers: str, prior_weight: float
) -> str:
    """Return SQL that shrinks a group estimate towards a prior. A single-provider group gets only the prior."""
    return f"((({n_providers} - 1) * {estimate} + {prior_weight}D * {prior}) / ({n_providers} - 1 + {prior_weight}D))"


def _aggregate_billed_procedures(source: Source) -> DataFrame:
    """Return the line count (``lines``) and mean log unit price per provider, claim type and procedure.

    Every line counts towards the mix; unknown procedure codes get the category ``unlisted``. Only lines with
    a positive amount, a known code and a claim type are used for price comparison.
    """
    line_prices = source.claim_lines.selectExpr(
        "claim_id",
        "procedure_code",
        "ln(double(billed_amount) / if(units > 0, units, 1)) AS log_price",
    )
    billed_procedures = (
        splittable_join(line_prices, source.claims, ["claim_id"])
        .groupBy("provider_id", "claim_type", "procedure_code")
        .agg(
            expr("count(*) AS lines"),
            expr("count(log_price) AS priced"),
            expr("avg(log_price) AS log_price"),
        )
        .join(
            source.procedure_codes.withColumn("listed", lit(True)),
            "procedure_code",
            "left",
        )
        .join(source.providers, "provider_id", "left")
        .selectExpr(
            "provider_id",
            "coalesce(lower(trim(specialty)), 'unknown') AS peer_group",
            "coalesce(claim_type, 'unknown') AS claim_type",
            "procedure_code",
            "if(listed, coalesce(category, 'unknown'), 'unlisted') AS category",
            "lines",
            "priced",
            "if(listed AND claim_type IS NOT NULL, log_price, NULL) AS log_price",
        )
    )
    return materialize(billed_procedures, "billed-procedures")


def _compute_signals(billed_procedures: DataFrame) -> DataFrame:
    """Compute each provider's price, intensity and mix signals, all on a log scale."""
    service_key = ["procedure_code", "claim_type"]
    service_stats = (
        billed_procedures.where("log_price IS NOT NULL")
        .groupBy(*service_key, "category")
        .agg(
            expr("count(*) AS billers"),
            expr("percentile_approx(log_price, 0.5) AS median"),
        )
    )
    category_mean = "avg(median) OVER (PARTITION BY category, claim_type)"
    baseline_prices = service_stats.selectExpr(
        *service_key,
        f"{_shrinkage_expr('median', category_mean, 'billers', PRIOR_BILLERS)} AS usual",
        f"billers / (billers + {PRIOR_PEERS}) AS certainty",
    )
    peer_key = ["peer_group", "claim_type", "category"]
    by_category = (
        billed_procedures.join(
            materialize(baseline_prices, "usual-prices"), service_key, "left"
        )
        .groupBy("provider_id", *peer_key)
        .agg(
            expr("sum(lines) AS lines"),
            expr("nullif(sum(priced * certainty), 0) AS compared"),
            expr("sum(priced * certainty * (log_price - usual)) AS markup"),
            expr("sum(priced * certainty * usual) AS dearness"),
        )
        .withColumn(
            "share",
            col("lines")
            / F.sum("lines").over(Window.partitionBy("provider_id", "claim_type")),
        )
    )
    category_stats = materialize(by_category, "billed-categories")
    peer_baselines = (
        category_stats.groupBy(*peer_key)
        .agg(
            expr("sum(share) AS votes"),
            expr("percentile_approx(dearness / compared, 0.5) AS usual_dearness"),
        )
        .withColumn(
            "usual_share",
            col("votes")
            / F.sum("votes").over(Window.partitionBy("peer_group", "claim_type")),
        )
    )
    total_weight = f"(sum(compared) + {PRIOR_LINES})"
    # Blend the provider's own mix into the baseline to limit the influence of one claim in a rare category.
    # Subtract (k - 1) / 2, the total divergence that sampling noise alone can produce across k categories.
    excess_divergence = "sum(lines * ln(share / (0.75 * usual_share + 0.25 * share))) - (count(*) - 1) / 2"
    return (
        splittable_join(category_stats, peer_baselines, peer_key)
        .groupBy("provider_id", "peer_group")
        .agg(
            expr("sum(lines) AS line_count"),
            expr(f"coalesce(sum(markup) / {total_weight}, 0) AS price"),
            expr(
                f"coalesce(sum(dearness - compared * usual_dearness) / {total_weight}, 0) AS intensity"
            ),
            expr(
                f"greatest({excess_divergence}, 0) / (sum(lines) + {PRIOR_LINES}) AS mix"
            ),
        )
    )
