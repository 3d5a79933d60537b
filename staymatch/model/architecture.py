"""Two-tower architecture definitions, including the architecture used for lodging search."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from staymatch.schema import (
    AMENITIES,
    PROPERTY_ATTRIBUTES,
    CALENDAR_FEATURES,
    FILTERS,
    PROPERTY_ID,
    SEARCH_NUMERICS,
)


@dataclass(frozen=True)
class Categorical:
    """A string column embedded as a vector of dimension ``width``.

    If ``slots`` is set, the column is an array and the embeddings of its first ``slots`` elements are
    concatenated, padded with the unknown token. Features with the same ``shared_table`` share an embedding table.
    ``identifier`` marks a table that grows with the data and is saved separately from the category code tables.
    """

    column: str
    width: int = 16
    slots: int | None = None
    shared_table: str | None = None
    identifier: bool = False

    @property
    def table(self) -> str:
        return self.shared_table or self.column

    @property
    def outputs(self) -> int:
        return self.width * (self.slots or 1)


@dataclass(frozen=True)
class Tower:
    """An encoder whose input is the numeric features followed by the categorical embeddings, in declared order.

    Numeric features are normalised if ``normalize_numerics`` is true, then passed through a ReLU layer with
    ``numeric_layer`` units if set. All ``layers`` except the last use ReLU. ``output_l2`` L2-normalises the output.
    """

    name: str
    numerics: tuple[str, ...] = ()
    categoricals: tuple[Categorical, ...] = ()
    layers: tuple[int, ...] = (64, 64)
    normalize_numerics: bool = True
    numeric_layer: int | None = None
    output_l2: bool = True

    def __post_init__(self):
        if not (self.numerics or self.categoricals):
            raise ValueError(f"Tower {self.name!r} has no features")

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*self.numerics, *(feature.column for feature in self.categoricals)]
            )
        )

    @property
    def numeric_outputs(self) -> int:
        return (self.numeric_layer or len(self.numerics)) if self.numerics else 0

    @property
    def widths(self) -> list[int]:
        """The input width followed by the width of each layer."""
        return [
            self.numeric_outputs
            + sum(feature.outputs for feature in self.categoricals),
            *self.layers,
        ]

    @property
    def tensors(self) -> dict[str, tuple[int, int]]:
        """The name and shape of every dense tensor."""
        shapes = {}
        num_features = len(self.numerics)
        if num_features and self.normalize_numerics:
            shapes |= {
                f"norm/{param}": (1, num_features)
                for param in ("gamma", "beta", "mean", "variance")
            }
        if num_features and self.numeric_layer:
            shapes |= {
                "numeric/kernel": (num_features, self.numeric_layer),
                "numeric/bias": (1, self.numeric_layer),
            }
        for depth, (input_dim, output_dim) in enumerate(
            zip(self.widths, self.layers), 1
        ):
            shapes |= {
                f"dense_{depth}/kernel": (input_dim, output_dim),
                f"dense_{depth}/bias": (1, output_dim),
            }
        return {f"{self.name}/{name}": shape for name, shape in shapes.items()}


@dataclass(frozen=True)
class Architecture:
    """A query tower and an item tower with the same output dimension, plus the item id column."""

    query: Tower
    item: Tower
    item_id: str = PROPERTY_ID

    def __post_init__(self):
        if self.query.name == self.item.name:
            raise ValueError("The towers need different names")
        if self.query.widths[-1] != self.item.widths[-1]:
            raise ValueError("The towers' outputs differ in width")
        for feature in self.categoricals:
            if feature.width != self.tables[feature.table]:
                raise ValueError(
                    f"The features of table {feature.table!r} differ in width"
                )

    @property
    def towers(self) -> tuple[Tower, Tower]:
        return self.query, self.item

    @property
    def categoricals(self) -> tuple[Categorical, ...]:
        return self.query.categoricals + self.item.categoricals

    @property
    def numerics(self) -> list[str]:
        return list(dict.fromkeys(self.query.numerics + self.item.numerics))

    @property
    def columns(self) -> list[str]:
        """All input columns that the model reads."""
        return list(
            dict.fromkeys([self.item_id, *self.query.columns, *self.item.columns])
        )

    @property
    def tables(self) -> dict[str, int]:
        """The name and dimension of every embedding table."""
        return {feature.table: feature.width for feature in self.categoricals}

    @property
    def id_tables(self) -> set[str]:
        """The id embedding tables, which grow with the data."""
        return {feature.table for feature in self.categoricals if feature.identifier}

    @property
    def tensors(self) -> dict[str, tuple[int, int]]:
        return self.query.tensors | self.item.tensors

    @property
    def trainable(self) -> list[str]:
        """The names of the trainable dense tensors: all except the normalisation statistics."""
        return [
            name
            for name in self.tensors
            if not name.endswith(("/norm/mean", "/norm/variance"))
        ]

    def with_towers(self, **options) -> "Architecture":
        """Return a copy with the given ``Tower`` options applied to both towers."""
        return replace(
            self,
            query=replace(self.query, **options),
            item=replace(self.item, **options),
        )

    def sharing(self, table: str, columns: Collection[str]) -> "Architecture":
        """Return a copy in which ``columns`` share the embedding table ``table``."""

        def with_shared_table(tower: Tower) -> Tower:
            features = (
                replace(f, shared_table=table) if f.column in columns else f
                for f in tower.categoricals
            )
            return replace(tower, categoricals=tuple(features))

        return replace(
            self, query=with_shared_table(self.query), item=with_shared_table(self.item)
        )

    @classmethod
    def from_dict(cls, config: Mapping) -> "Architecture":
        """Build an architecture from ``dataclasses.asdict`` output, including after a JSON round trip."""

        def parse_tower(options: Mapping) -> Tower:
            features = tuple(
                Categorical(**feature) for feature in options["categoricals"]
            )
            tuple_fields = {
                "numerics": tuple(options["numerics"]),
                "layers": tuple(options["layers"]),
            }
            return Tower(**{**options, **tuple_fields, "categoricals": features})

        return cls(
            parse_tower(config["query"]), parse_tower(config["item"]), config["item_id"]
        )


LODGING_ARCHITECTURE = Architecture(
    query=Tower(
        "query",
        SEARCH_NUMERICS,
        (
            Categorical("point_of_sale"),
            Categorical("geo_location_country"),
            Categorical("destination_id", identifier=True),
            *map(Categorical, CALENDAR_FEATURES),
            Categorical(FILTERS, slots=4),
        ),
    ),
    item=Tower(
        "property",
        AMENITIES,
        (
            Categorical(PROPERTY_ID, 32, identifier=True),
            *map(Categorical, PROPERTY_ATTRIBUTES),
        ),
    ),
)
