"""Domain defaults for burn-severity data: classes, covariates, rules, model presets.

Everything here is a parameter of the generic operators; nothing in the
operators hard-codes these values.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Severity classes in ordinal order (code = position).
CLASSES: tuple[str, ...] = ("unburned", "low", "moderate", "high")

# Whole-value label aliases applied before classes are checked.
LABEL_ALIASES: dict[str, str] = {"mod": "moderate"}

LABEL_COL = "sbs"
GROUP_COL = "fire_year"

# The 30 model covariates of the deployed model, in model order.
MODEL_FEATURES: tuple[str, ...] = (
    "dnbr", "dndvi", "dndbi", "dbsi", "nbr", "bsi", "ndvi", "ndbi",
    "meanelev_32", "wc_bio19", "nir_band", "wc_bio05", "rdgh_6", "blue_band",
    "minelev_4", "green_band", "wc_bio06", "swir2_band", "pisrdif_2021_11_22",
    "pisrdif_2021_12_22", "stddevelev_32", "maxc_2", "wc_bio12", "wc_bio07",
    "dmndwi", "wc_bio18", "wc_bio17", "wc_bio02", "vd_5", "planc_32",
)

# Covariates of the main point table in table order; the supplement lacks the
# last two terrain names listed in SUPPLEMENT_MISSING.
POINT_COVARIATES: tuple[str, ...] = (
    "blue_band", "green_band", "red_band", "nir_band", "swir1_band", "swir2_band", "ndvi", "ndbi", "mndwi",
    "nbr", "bsi", "dndvi", "dndbi", "dmndwi", "dnbr", "dbsi", "meanelev_32", "minelev_4", "stddevelev_32",
    "maxc_2", "planc_32", "rdgh_6", "vd_5", "pisrdif_2021_11_22", "pisrdif_2021_12_22", "slope_4", "aspct_4",
    "tpi_8", "twi_2", "rlp_6", "genelev_16", "hs_3", "sth_8", "profc_16",
    *[f"wc_bio{i:02d}" for i in range(1, 20)],
)
SUPPLEMENT_MISSING: tuple[str, ...] = ("rlp_6", "genelev_16")

# Names never treated as features, compared lower-cased.
EXCLUDED_FEATURE_NAMES: tuple[str, ...] = (
    "sbs", "fire_year", "fire", "source", "data_source", "point_x", "point_y",
    "pointx", "pointy", "geo", "system_index", "label", "latitude", "longitude",
    "lat", "lon", "x", "y",
)

# Numeric columns of the point tables that are coordinates, never covariates.
COORDINATE_COLS: tuple[str, ...] = ("point_x", "point_y", "latitude", "longitude")

# Metadata left out when main and supplement points are appended with tags.
TAGGED_UNION_DROP: tuple[str, ...] = (
    "system_index", "survey_source", "source", "geo", "point_x", "point_y",
    "latitude", "longitude",
)

# Covariate categories: ordered (name, kind, patterns); the first match wins.
# kind "is" compares the exact name, "starts" a prefix of the lower-cased name,
# "contains" a substring of the lower-cased name.
FEATURE_CATEGORY_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("Spectral Bands", "is", ("blue_band", "green_band", "red_band", "nir_band", "swir1_band", "swir2_band")),
    ("Spectral Indices", "is", ("ndvi", "ndbi", "mndwi", "nbr", "bsi")),
    ("Differenced Indices", "is", ("dndvi", "dndbi", "dmndwi", "dnbr", "dbsi")),
    ("Climate (WorldClim)", "starts", ("wc_",)),
    ("Solar Radiation", "contains", ("pisr",)),
    ("Slope/Aspect", "contains", ("aspct", "slope")),
    ("Elevation", "contains", ("elev",)),
    ("Curvature", "contains", ("crosc", "longc", "planc", "profc", "maxc", "minc", "tsc")),
    ("Terrain Indices", "contains", ("tpi", "tri", "twi", "spi", "vrm", "rdgh")),
    ("Geomorphology", "contains", ("gmrph", "morpfeat", "genelev", "dah", "msp", "sth")),
    ("Hydrology", "contains", ("swi", "vd", "vdcn", "hn", "hac", "hbc", "hs_", "mbi", "rlp", "sl_", "po_", "no_")),
)
DEFAULT_CATEGORY = "Other Terrain"

# Misclassification costs (true class -> predicted class) used by the
# cost-weighted loss; every other off-diagonal cell costs 1, the diagonal 0.
COST_OVERRIDES: dict[tuple[str, str], float] = {
    ("moderate", "low"): 1.5,
    ("moderate", "high"): 0.8,
}

# Composite score of the model search: weights of mean kappa and mean high recall.
COMPOSITE_WEIGHTS: tuple[float, float] = (0.7, 0.3)

SEED = 42

# Patch records: 33 x 33 pixels, 12 surface-reflectance bands plus 4 index bands.
PATCH_SIDE = 33
PATCH_PIXELS = PATCH_SIDE * PATCH_SIDE
PATCH_BANDS: tuple[str, ...] = tuple(
    f"{when}_sr_b{b}" for when in ("pre", "post") for b in range(2, 8)
)
PATCH_INDEX_BANDS: tuple[str, ...] = ("patch_dnbr", "patch_dndvi", "patch_nbr", "patch_ndvi")


def cost_matrix(classes=CLASSES) -> list[list[float]]:
    """Dense cost matrix, rows = true class, columns = predicted class."""
    return [
        [0.0 if t == p else COST_OVERRIDES.get((t, p), 1.0) for p in classes]
        for t in classes
    ]


@dataclass(frozen=True)
class ModelPreset:
    """A named learner configuration.

    kind: "forest" (bootstrap forest), "randomized_trees" (no bootstrap,
    random thresholds), "boosted" (softmax gradient boosting),
    "mlp" (feed-forward network).
    class_weight: None, "balanced" or "balanced_subsample".
    depth None means as deep as the rows allow, up to 30 levels.
    """

    name: str
    kind: str
    trees: int = 100
    depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    min_child_weight: float = 1.0
    class_weight: str | None = None
    features_per_split: str = "sqrt"
    hidden_layers: tuple[int, ...] = ()
    max_epochs: int = 100
    patience: int = 15
    extra: dict = field(default_factory=dict)

    def scaled(self, max_trees: int | None = None) -> "ModelPreset":
        """The same preset with at most max_trees trees or boosting rounds."""
        if max_trees is None or self.trees <= max_trees:
            return self
        return replace(self, trees=max_trees)


# The eleven presets of the model search (seed 42 throughout).
MODEL_PRESETS: dict[str, ModelPreset] = {
    "RF_balanced": ModelPreset("RF_balanced", "forest", trees=500, depth=None, min_split=2, min_leaf=1, class_weight="balanced"),
    "RF_bal_sub": ModelPreset("RF_bal_sub", "forest", trees=500, depth=20, min_split=10, min_leaf=2, class_weight="balanced_subsample"),
    "RF_1000trees": ModelPreset("RF_1000trees", "forest", trees=1000, depth=25, min_split=2, min_leaf=2, class_weight="balanced"),
    "ExtraTrees": ModelPreset("ExtraTrees", "randomized_trees", trees=500, depth=None, min_split=2, min_leaf=1, class_weight="balanced"),
    "ExtraTrees_tuned": ModelPreset("ExtraTrees_tuned", "randomized_trees", trees=1000, depth=25, min_split=5, min_leaf=2, class_weight="balanced_subsample"),
    "GBM_default": ModelPreset("GBM_default", "boosted", trees=300, depth=5, rate=0.1, row_share=0.8, min_split=5),
    "GBM_deep": ModelPreset("GBM_deep", "boosted", trees=500, depth=8, rate=0.05, row_share=0.8, min_split=10),
    "XGB_default": ModelPreset("XGB_default", "boosted", trees=500, depth=6, rate=0.05, row_share=0.8, column_share=0.8, min_child_weight=3, class_weight="balanced"),
    "XGB_deep": ModelPreset("XGB_deep", "boosted", trees=800, depth=8, rate=0.05, row_share=0.8, column_share=0.8, min_child_weight=1, class_weight="balanced"),
    "XGB_shallow": ModelPreset("XGB_shallow", "boosted", trees=1000, depth=4, rate=0.01, row_share=0.8, column_share=0.8, min_child_weight=3, class_weight="balanced"),
    "XGB_lr01": ModelPreset("XGB_lr01", "boosted", trees=1000, depth=6, rate=0.01, row_share=0.8, column_share=0.8, min_child_weight=3, class_weight="balanced"),
}

# The deployed model.
DEPLOYED_PRESET = MODEL_PRESETS["XGB_lr01"]

# Forest used by the stand-alone tools (cross-validation, learning curve, contrast).
STANDALONE_FOREST = ModelPreset("RF_standalone", "forest", trees=500, depth=None, min_split=5, min_leaf=2, class_weight="balanced")

# Learners of the consensus importance ranking.
IMPORTANCE_FOREST = ModelPreset("RF_importance", "forest", trees=200, depth=15, min_split=5, min_leaf=2, class_weight="balanced")
IMPORTANCE_BOOSTER = ModelPreset("XGB_importance", "boosted", trees=200, depth=8, rate=0.1, row_share=0.8, column_share=0.8)

# Class-weighted feed-forward network with early stopping.
MLP_PRESET = ModelPreset("MLP", "mlp", hidden_layers=(128, 64, 32), max_epochs=100, patience=15, class_weight="balanced")

# Feature-set names of the model search.
FEATURE_SET_SIZES: dict[str, int | None] = {"Top30": 30, "Top50": 50, "Top75": 75, "All": None}

# Hyperparameter grids of the forest search.
QUICK_FOREST_GRID: dict[str, list] = {
    "n_estimators": [200, 300],
    "max_depth": [10, 15, 20],
    "min_samples_split": [5, 10],
    "min_samples_leaf": [2, 4],
    "max_features": ["sqrt", "0.5"],
    "class_weight": ["balanced"],
}
FULL_FOREST_GRID: dict[str, list] = {
    "n_estimators": [100, 200, 300, 500],
    "max_depth": [5, 10, 15, 20, None],
    "min_samples_split": [2, 5, 10, 20],
    "min_samples_leaf": [1, 2, 4, 8],
    "max_features": ["sqrt", "log2", "0.3", "0.5"],
    "class_weight": ["balanced", "balanced_subsample"],
}
