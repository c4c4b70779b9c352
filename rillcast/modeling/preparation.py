"""Feature preprocessing: impute numeric and boolean features, and one-hot encode categorical features."""

from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted
from rillcast.functions.numbers import parse_number_sql
from rillcast.storage.filesystem import FileSystem

NUMBER = "number"
BOOLEAN = "boolean"
CATEGORY = "category"


def parse_feature_sql(name: str, kind: str) -> str:
    """Return SQL that parses a raw feature as a string if categorical, otherwise as a number (null if invalid)."""
    if kind == CATEGORY:
        return f"string({quoted(name)})"
    return (
        f"double(try_cast({quoted(name)} AS boolean))"
        if kind == BOOLEAN
        else parse_number_sql(name)
    )


class EncodedFeature(NamedTuple):
    """One element of the feature vector: an imputed feature or a one-hot indicator for a categorical ``level``."""

    feature: str
    level: str | None

    def sql(self, feature_sql: str) -> str:
        """Return the SQL expression that computes this element from ``feature_sql``."""
        return (
            feature_sql
            if self.level is None
            else f"double({feature_sql} <=> string(X'{self.level.encode().hex()}'))"
        )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters learned from the training data.

    ``means`` holds the imputation values for numeric features and ``booleans``. ``levels`` lists the one-hot encoded
    values of each categorical feature; null, rare and unseen values encode as all zeros.
    """

    means: dict[str, float]
    levels: dict[str, list[str]] = field(default_factory=dict)
    booleans: list[str] = field(default_factory=list)

    @property
    def kinds(self) -> dict[str, str]:
        imputed_kinds = {
            name: BOOLEAN if name in self.booleans else NUMBER for name in self.means
        }
        return imputed_kinds | dict.fromkeys(self.levels, CATEGORY)

    @property
    def features(self) -> list[str]:
        return list(self.kinds)

    @property
    def inputs(self) -> list[EncodedFeature]:
        return [
            EncodedFeature(name, level)
            for name in self.features
            for level in self.levels.get(name, [None])
        ]

    @property
    def input_names(self) -> list[str]:
        return [
            feature if level is None else f"{feature}={level}"
            for feature, level in self.inputs
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the parameters to a new JSON file for use at scoring time."""
        FileSystem(spark, path).write_json(path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls(**FileSystem(spark, path).read_json(path))

    def fill(self, parsed_df: DataFrame) -> DataFrame:
        """Record each row's null feature count in ``n_imputed``, then impute numeric and boolean features."""
        null_count = F.expr(
            " + ".join(f"int({quoted(name)} IS NULL)" for name in self.features)
        )
        counted_df = parsed_df.withColumn("n_imputed", null_count)
        return counted_df.fillna(self.means) if self.means else counted_df

    def assemble(self, imputed_df: DataFrame) -> DataFrame:
        """Encode the features and assemble them into the ``features`` vector column."""
        input_cols = {
            f"_input_{i}": F.expr(encoded.sql(quoted(encoded.feature)))
            for i, encoded in enumerate(self.inputs)
        }
        assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
        return assembler.transform(imputed_df.withColumns(input_cols)).drop(*input_cols)

    def apply(self, df: DataFrame) -> DataFrame:
        """Parse, impute and assemble ``features`` for a raw batch or streaming DataFrame."""
        parsed_df = df.withColumns(
            {
                name: F.expr(parse_feature_sql(name, kind))
                for name, kind in self.kinds.items()
            }
        )
        return self.assemble(self.fill(parsed_df))
