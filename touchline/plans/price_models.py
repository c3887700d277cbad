"""Train, save, load and refit price models of any model family.

Every model predicts log market value from features shared by all leagues, plus an offset for the player's league.
Offsets are held in a table, so they scale to any number of leagues. Linear models are stored as a table of `term` and
`weight`, and Spark ML models as a versioned folder. Both have a model card recording the spec and training seasons.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict, dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model, regression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.entries import (
    ROLES,
    metric_array,
    metric_names,
    fill_missing_sql,
    role,
    role_flags,
)
from touchline.operators.fingerprints import fingerprint_settings, compute_fingerprints
from touchline.operators.fixed_effects import fit_fixed_effects
from touchline.operators.frames import collect_small
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.parcels import repartition_packed
from touchline.plans.valuation import (
    INTERCEPT,
    LEAGUE_SHRINKAGE,
    LEAGUE_TERM_PREFIX,
    ROLE_TERM_PREFIX,
    BoundedModel,
    PriceModel,
    LinearPriceModel,
    LeagueOffsetModel,
    one_hot_encode,
    compute_league_offsets,
    validate_input_columns,
    with_league_adjusted_label,
)
from touchline.session import run_concurrently, materialise
from touchline.sources.folders import VersionedJsonStore
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import SCHEMAS

# Models with at most this many terms are inlined in the query plan. Larger models join their league offsets instead.
MAX_INLINED_TERMS = 256

# Market value rises and then falls with age, so Spark ML models use the squared distance from this age as a feature.
PEAK_AGE = 26
# Each task sends one histogram per tree node, however few examples it has. Small tasks are therefore used only
# until the target parallelism is reached, after which task size grows up to what fits in memory.
EXAMPLES_PER_TASK = 5000
MOST_EXAMPLES_PER_TASK = 200_000
TARGET_TRAINING_TASKS = 12
MAX_TRAINING_TASKS = 10_000
# Labels rounded to multiples of this step sum exactly, so summation order cannot affect a tree's choice of split.
LABEL_STEP = 2**-8

# Linear families: least squares on the terms of an existing table, and ridge regression on all inputs and leagues.
GIVEN_TERMS, LINEAR = "given_terms", "linear"
SPARK_ML_FAMILIES = {
    "ridge": (regression.LinearRegression, regression.LinearRegressionModel),
    "random_forest": (
        regression.RandomForestRegressor,
        regression.RandomForestRegressionModel,
    ),
    "boosted_trees": (regression.GBTRegressor, regression.GBTRegressionModel),
}


class ModelLoadError(ValueError):
    """Raised when a price model is missing, empty or unreadable."""


@dataclass(frozen=True)
class ModelSpec:
    """A model family and its estimator's hyperparameters."""

    family: str
    settings: dict = field(default_factory=dict)

    def fit_regressor(self, examples: DataFrame) -> tuple[Model, DataFrame]:
        """Fit a Spark ML model on the output of `build_training_examples` and return it with its league offsets."""
        estimator_class, _ = SPARK_ML_FAMILIES[self.family]
        regressor = estimator_class(predictionCol="log_value", **self.settings).fit(
            examples
        )
        return regressor, compute_league_offsets(
            regressor.transform(examples), F.expr("ln(market_value) - log_value")
        )


@dataclass(frozen=True)
class FittedRegressor:
    """A Spark ML model with the metrics that it was trained on."""

    metrics: list[str]
    regressor: Model

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        scorer = self.regressor.copy({self.regressor.featuresCol: "_inputs"})
        return scorer.transform(
            with_model_inputs(entries, self.metrics, "_inputs")
        ).drop("_inputs")


@dataclass(frozen=True)
class StoredModel:
    """A loaded model of any family that can predict player values and be refitted on new data.

    `inputs` lists the non-league terms of a linear model, or the input metrics of a Spark ML model. `leagues` holds
    the `offset` for each `comp`, and `training` holds the number of training entries per season, if known.
    """

    path: str
    scorer: PriceModel
    recipe: ModelSpec
    inputs: list[str]
    leagues: DataFrame
    training: dict[str, int]
    content: DataFrame | str

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        return self.scorer.with_log_value(entries)

    @cached_property
    def fingerprint(self) -> str:
        """A hash that distinguishes this model from any with different predictions, even at the same path."""
        return (
            self.content
            if isinstance(self.content, str)
            else compute_fingerprints(self.content, F.lit(0))[0]
        )

    def refit(self, entries: DataFrame, path: str) -> StoredModel:
        """Fit and save a new model on `entries` with the same spec and inputs, leaving this model unchanged."""
        if str(path).rstrip("/") == self.path:
            raise ValueError(
                "the new model would take the place of the old one; choose another output folder"
            )
        if self.recipe.family != GIVEN_TERMS:
            return train_price_model(entries, self.recipe, path, self.inputs)
        terms = _fit_terms(entries, self.inputs, only_leagues=self.leagues)
        if terms is None:
            terms = _read_term_table(entries.sparkSession, self.path)
        StoredTable(entries.sparkSession, path).replace(terms)
        return _finalise_model(entries, path, self.recipe, self.inputs)


def train_price_model(
    entries: DataFrame, recipe: ModelSpec, path: str, inputs: list[str] | None = None
) -> StoredModel:
    """Fit and save a model of log value on age, role, league and metrics, using entries with a market value."""
    spark = entries.sparkSession
    if recipe.family == LINEAR:
        inputs = inputs or [
            INTERCEPT,
            "age",
            *metric_names(entries),
            *(ROLE_TERM_PREFIX + name for name in ROLES),
        ]
        if (
            terms := _fit_terms(
                entries, inputs, shrinkage=LEAGUE_SHRINKAGE, **recipe.settings
            )
        ) is None:
            raise ValueError("there are no entries with a market value to train on")
        StoredTable(spark, path).replace(terms)
        return _finalise_model(entries, path, recipe, inputs)
    inputs = inputs or metric_names(entries)
    version = f"model-{uuid.uuid4().hex}"
    regressor, offsets = recipe.fit_regressor(build_training_examples(entries, inputs))
    run_concurrently(
        spark,
        lambda: regressor.save(f"{path}/{version}/regressor"),
        lambda: offsets.write.parquet(f"{path}/{version}/league_offsets"),
    )
    return _finalise_model(entries, path, recipe, inputs, version=version)


def is_trained(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a completed training run."""
    return _model_card_store(spark, path).latest is not None


def load_price_model(spark: SparkSession, path: str) -> StoredModel:
    """Load a model saved by a Touchline job, or a plain Parquet table of `term` and `weight`, from `path`."""
    path = str(path).rstrip("/")
    try:
        card = _model_card_store(spark, path).latest or {
            "recipe": {"family": GIVEN_TERMS},
            "training": {},
        }
        metadata = {
            "path": path,
            "recipe": ModelSpec(**card["recipe"]),
            "training": card["training"],
        }
        if "version" in card:
            return StoredModel(
                **metadata,
                **_load_regressor_components(spark, f"{path}/{card['version']}", card),
            )
        return StoredModel(
            **metadata,
            **_build_linear_components(
                _read_term_table(spark, path), metadata["recipe"]
            ),
        )
    except (KeyError, ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"there is no usable price model at {path}: {str(error).splitlines()[0]}"
        ) from error


def with_model_inputs(
    entries: DataFrame, metrics: list[str], name: str = "features"
) -> DataFrame:
    """Add the Spark ML feature vector: age, metrics (missing as 0), squared distance from peak age, and role flags."""
    return _with_input_array(entries, metrics, name).withColumn(
        name, array_to_vector(F.col(name))
    )


def build_training_examples(entries: DataFrame, metrics: list[str]) -> DataFrame:
    """Materialise `features` and a league-adjusted `label` for entries with a market value, in deterministic order.

    Spark ML samples by row position, so training is reproducible only if the order is deterministic.
    """
    priced_entries = entries.where("market_value > 0")
    num_tasks = num_training_tasks(priced_entries.count())
    examples = _with_input_array(
        with_league_adjusted_label(priced_entries), metrics, "features"
    ).selectExpr(
        "entry_id",
        "comp",
        "market_value",
        "features",
        f"rint(label / {LABEL_STEP}D) * {LABEL_STEP}D AS label",
    )
    sorted_examples = repartition_packed(
        examples, num_tasks, "entry_id"
    ).sortWithinPartitions("entry_id")
    return materialise(
        sorted_examples.withColumn("features", array_to_vector(F.col("features")))
    )


def num_training_tasks(num_examples: int) -> int:
    """Return the number of training partitions. It ignores cluster size, so any cluster trains the same model."""
    num_small_tasks = min(
        math.ceil(num_examples / EXAMPLES_PER_TASK), TARGET_TRAINING_TASKS
    )
    return min(
        max(1, num_small_tasks, math.ceil(num_examples / MOST_EXAMPLES_PER_TASK)),
        MAX_TRAINING_TASKS,
    )


def _with_input_array(entries: DataFrame, metrics: list[str], name: str) -> DataFrame:
    numeric_columns = ["age", *metrics]
    validate_input_columns(entries, numeric_columns)
    base_features = F.expr(f"transform({name}, x -> {fill_missing_sql('x')})")
    derived_features = F.array(F.pow(F.zeroifnull("age") - PEAK_AGE, 2), *role_flags())
    return entries.withColumn(name, metric_array(numeric_columns)).withColumn(
        name, F.concat(base_features, derived_features)
    )


def _fit_terms(
    entries: DataFrame,
    inputs: list[str],
    only_leagues: DataFrame | None = None,
    **penalties: float,
) -> DataFrame | None:
    """Fit a linear model on priced entries and return its terms, including one per league (or per `only_leagues` row)."""
    base_model = LinearPriceModel(dict.fromkeys(inputs, 0.0))
    validate_input_columns(entries, base_model.columns)
    roles = list(base_model.categories(ROLE_TERM_PREFIX))
    priced_entries = entries.where("market_value > 0")
    vector = F.concat(
        metric_array(base_model.columns),
        one_hot_encode(role(), roles),
        F.array(F.ln("market_value")),
    )
    examples = priced_entries.select("comp", vector.alias("vector"))
    if only_leagues is None:
        examples = examples.withColumnRenamed("comp", "group")
    else:
        examples = lookup_join(
            examples,
            broadcast_if_small(only_leagues.selectExpr("comp", "comp AS group")),
            ["comp"],
        )
    fit = fit_fixed_effects(examples, INTERCEPT in inputs, **penalties)
    if fit is None:
        return None
    weights = dict(
        zip(
            [*base_model.columns, *(ROLE_TERM_PREFIX + name for name in roles)],
            fit.weights.tolist(),
        )
    )
    weights |= {INTERCEPT: fit.intercept} if INTERCEPT in inputs else {}
    offsets = fit.offsets.withColumnRenamed("group", "comp")
    if only_leagues is not None:
        offsets = only_leagues.select("comp").join(offsets, "comp", "left")
    league_terms = offsets.selectExpr(
        f"'{LEAGUE_TERM_PREFIX}' || comp", "nvl(offset, 0D)"
    )
    return LinearPriceModel(weights).as_table(entries.sparkSession).union(league_terms)


def _finalise_model(
    entries: DataFrame,
    path: str,
    recipe: ModelSpec,
    inputs: list[str],
    **extra_fields: str,
) -> StoredModel:
    """Write the model card, which marks training as complete, and reload the model from storage."""
    season_counts = collect_small(
        entries.where("market_value > 0").groupBy("season").count(),
        "the list of seasons",
    )
    card = {
        "recipe": asdict(recipe),
        "inputs": inputs,
        "training": dict(sorted(season_counts)),
        **extra_fields,
    }
    _model_card_store(entries.sparkSession, path).add(card)
    return load_price_model(entries.sparkSession, path)


def _model_card_store(spark: SparkSession, path: str) -> VersionedJsonStore:
    return VersionedJsonStore(spark, f"{path}/_card")


def _read_term_table(spark: SparkSession, path: str) -> DataFrame:
    table = StoredTable(spark, path)
    schema = SCHEMAS["value_model"]
    return (
        table.read(schema)
        if table.exists
        else spark.read.schema(schema).parquet(path).select("term", "weight")
    )


def _build_linear_components(terms: DataFrame, recipe: ModelSpec) -> dict:
    is_league = F.col("term").startswith(LEAGUE_TERM_PREFIX)
    offsets = terms.where(is_league).selectExpr(
        f"substr(term, {len(LEAGUE_TERM_PREFIX) + 1}) AS comp", "weight AS offset"
    )
    if (
        len(term_rows := terms.limit(MAX_INLINED_TERMS + 1).collect())
        <= MAX_INLINED_TERMS
    ):
        if not term_rows:
            raise ValueError("it has no terms")
        scorer = base_model = LinearPriceModel.checked(term_rows)
        content = fingerprint_settings(base_model)
    else:
        is_valid_league = is_league & (F.abs("weight") < math.inf)
        base_model = LinearPriceModel.of(terms.where(~is_valid_league.eqNullSafe(True)))
        scorer = LeagueOffsetModel(base_model, offsets)
        content = terms
    inputs = [
        term for term in base_model.weights if not term.startswith(LEAGUE_TERM_PREFIX)
    ]
    scorer = BoundedModel(scorer) if recipe.family == LINEAR else scorer
    return {"scorer": scorer, "inputs": inputs, "leagues": offsets, "content": content}


def _load_regressor_components(spark: SparkSession, folder: str, card: dict) -> dict:
    _, model_class = SPARK_ML_FAMILIES[card["recipe"]["family"]]
    regressor = FittedRegressor(card["inputs"], model_class.load(f"{folder}/regressor"))
    offsets = spark.read.schema("comp string, offset double").parquet(
        f"{folder}/league_offsets"
    )
    scorer = BoundedModel(LeagueOffsetModel(regressor, offsets))
    content = fingerprint_settings(card)
    return {
        "scorer": scorer,
        "inputs": card["inputs"],
        "leagues": offsets,
        "content": content,
    }
