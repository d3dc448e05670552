"""Storage for fitted models and the metadata needed to prepare their input features."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode

from mudcast.defaults import FEATURES
from mudcast.models.scoring import is_usable
from mudcast.operators.components import Loading, source_columns, with_components
from mudcast.operators.features import WEATHER_FEATURES
from mudcast.schemas import FITTED_MODEL_FIELDS
from mudcast.sources.tables import Load, Table


class Manifest(NamedTuple):
    """The input ``features`` of a model set and the component ``loadings`` it was fitted with."""

    features: Sequence[str] = FEATURES
    loadings: Sequence[Loading] = ()

    @property
    def weather_columns(self) -> list[str]:
        """The source columns that the features are derived from."""
        return source_columns(self.features)

    def with_features(self, days_df: DataFrame) -> DataFrame:
        """Add the required component columns to ``days_df``, which must contain the ``weather_columns``."""
        return with_components(
            days_df,
            [
                loading
                for loading in self.loadings
                if loading.component in self.features
            ],
        )

    def inputs(self, days_df: DataFrame, *keys: str) -> DataFrame:
        """Select the model inputs: ``trail``, ``day``, any additional ``keys`` and the features."""
        return self.with_features(days_df).select("trail", "day", *keys, *self.features)


class ModelSet(NamedTuple):
    """A ``table`` with one model per trail, and the manifest stored with it."""

    table: DataFrame
    manifest: Manifest = Manifest()


class ModelStore(Table):
    """Model table that stores each load's manifest in its commit marker.

    Models, loadings and the feature list are committed atomically, so an interrupted job leaves them consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"trail string, {FITTED_MODEL_FIELDS}")

    def save(
        self,
        models_df: DataFrame,
        loadings: Sequence[Loading] = (),
        offered: Sequence[str] = WEATHER_FEATURES,
    ) -> ModelSet:
        """Replace the stored models with ``models_df`` and return them reloaded from storage.

        A model may use the ``offered`` columns and the components in ``loadings``. The manifest lists the default
        features plus those of every model whose features are all available. Models written with ``replace`` get only
        the default features.
        """
        folder = self._write_next(models_df)
        available_features = list(
            dict.fromkeys(
                [*FEATURES, *offered, *(loading.component for loading in loadings)]
            )
        )
        usable_df = self._read([f"{self.path}/{folder}"]).where(
            is_usable(available_features)
        )
        required_features = {
            *FEATURES,
            *usable_df.select(explode("features")).agg(collect_set("col")).first()[0],
        }
        manifest = {
            "features": [
                name for name in available_features if name in required_features
            ],
            "loadings": [loading._asdict() for loading in loadings],
        }
        self._mark(folder, None, "replaced", json.dumps(manifest))
        return self.current()

    def manifest(self) -> Manifest:
        """Return the manifest of the current models, or the default manifest if none are stored."""
        return self._manifest_of(self.loads()[-1]) if self.exists() else Manifest()

    def current(self) -> ModelSet:
        """Return the current models and their matching manifest, even during a write. Raise if none are stored."""
        self._fail_if_absent()
        load = self.loads()[-1]
        return ModelSet(
            self._read([f"{self.path}/{load.folder}"]).drop("load"),
            self._manifest_of(load),
        )

    def _manifest_of(self, load: Load) -> Manifest:
        metadata = self._note_of(load) or Manifest()._asdict()
        return Manifest(
            tuple(metadata["features"]),
            [Loading(**loading) for loading in metadata["loadings"]],
        )
