"""The 18 warehouse models, with their layers and upstream dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from reelmart.models import analyses, countries, lists, staging, star
from reelmart.models.catalogue import Catalogue, StarCatalogue

VIEW_LAYERS = ("staging", "intermediate")
TABLE_LAYERS = ("marts", "analysis")
LAYERS = VIEW_LAYERS + TABLE_LAYERS

PAIR_VIEWS = {
    "genre": "title_genres",
    "director": "title_directors",
    "country": "title_countries",
}


@dataclass(frozen=True)
class Model:
    """A named query. ``define`` takes its ``inputs`` as DataFrames in order, or as a catalogue for analysis models.

    A ``costly`` view requires a shuffle, so a build computes it once for all downstream models.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    costly: bool = False

    def rows(
        self, read_model: Callable[[str], DataFrame], catalogue: Catalogue | None = None
    ) -> DataFrame:
        """Build the model's DataFrame, resolving inputs by name with ``read_model``. Analyses can share a ``catalogue``."""
        if self.layer == "analysis":
            return self.define(catalogue or StarCatalogue(read_model))
        return self.define(*map(read_model, self.inputs))


def get_warehouse_models(unique_ids: bool = True) -> list[Model]:
    """Return all models in dependency order.

    The input contract guarantees ``unique_ids``, which lets the pair views skip a shuffle. Disable it
    for a raw table that was loaded without validation.
    """
    staged_inputs = ("stg_titles",)
    build_pairs = partial(lists.title_members, unique_ids=unique_ids)
    build_country_pairs = partial(countries.title_countries, unique_ids=unique_ids)
    return [
        Model("stg_titles", "staging", ("raw_titles",), staging.stage, costly=True),
        Model(
            "title_genres",
            "intermediate",
            staged_inputs,
            partial(build_pairs, dimension="genre"),
        ),
        Model(
            "title_directors",
            "intermediate",
            staged_inputs,
            partial(build_pairs, dimension="director"),
        ),
        Model(
            "title_countries",
            "intermediate",
            staged_inputs,
            build_country_pairs,
            costly=True,
        ),
        Model("dim_title", "marts", staged_inputs, star.title_dimension),
        *(
            _create_pair_model(f"dim_{dimension}", star.member_dimension, dimension)
            for dimension in PAIR_VIEWS
        ),
        *(
            _create_pair_model(f"bridge_title_{dimension}", star.bridge, dimension)
            for dimension in PAIR_VIEWS
        ),
        _create_analysis_model(analyses.director_movie_tv_split, "director"),
        _create_analysis_model(analyses.top_comedy_country, "genre", "country"),
        _create_analysis_model(analyses.top_director_by_year, "director"),
        _create_analysis_model(analyses.avg_duration_by_genre, "genre"),
        _create_analysis_model(analyses.horror_comedy_directors, "genre", "director"),
        _create_analysis_model(analyses.content_mix_by_year),
        _create_analysis_model(analyses.acquisition_lag),
    ]


def create_model_reader(
    sources: Mapping[str, DataFrame], unique_ids: bool = True
) -> Callable[[str], DataFrame]:
    """Return a function that resolves any model by name, deriving it from ``sources`` without a warehouse."""
    models = {model.name: model for model in get_warehouse_models(unique_ids)}

    @cache
    def read_model(name: str) -> DataFrame:
        return sources[name] if name in sources else models[name].rows(read_model)

    return read_model


def _create_pair_model(
    name: str, transform: Callable[..., DataFrame], dimension: str
) -> Model:
    return Model(
        name, "marts", (PAIR_VIEWS[dimension],), partial(transform, dimension=dimension)
    )


def _create_analysis_model(
    analysis: Callable[[Catalogue], DataFrame], *dimensions: str
) -> Model:
    inputs = (
        "dim_title",
        *(
            f"{prefix}_{name}"
            for name in dimensions
            for prefix in ("dim", "bridge_title")
        ),
    )
    return Model(analysis.__name__, "analysis", inputs, analysis)
