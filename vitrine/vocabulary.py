"""Label sets used by the catalogs, annotations, detectors and classifiers."""

SEGMENTS = ("female", "male")

# Catalog categories that are recommended as tops and as bottoms.
TOP_CATEGORIES = (
    "니트웨어",
    "셔츠",
    "블라우스",
    "베스트",
    "점퍼",
    "티셔츠",
    "브라탑",
    "후드티",
    "가디건",
    "긴팔 셔츠",
    "반팔 셔츠",
    "긴팔 외투",
    "반팔 외투",
    "긴팔 아우터",
    "반팔 아우터",
)
BOTTOM_CATEGORIES = (
    "팬츠",
    "스커트",
    "청바지",
    "레깅스",
    "긴바지",
    "드레스",
    "조거팬츠",
    "긴팔 드레스",
    "반팔 드레스",
    "치마",
)
DRESS = "드레스"

# Category groups for the one-per-category recommender, which treats dresses as tops.
CATEGORIES_BY_SHELF = {
    "top": (
        "니트웨어",
        "셔츠",
        "블라우스",
        "베스트",
        "점퍼",
        "티셔츠",
        "드레스",
        "브라탑",
        "후드티",
        "가디건",
    ),
    "bottom": ("팬츠", "스커트", "청바지", "레깅스", "조거팬츠"),
}

# Styles that the request form spells differently from the catalog.
STYLE_SPELLINGS = {"트래디셔널": "트레디셔널"}

# Garment detector classes, ordered by class id and mapped to their annotation slots.
GARMENT_CLASSES = {
    "short_sleeved_shirt": "top",
    "long_sleeved_shirt": "top",
    "short_sleeved_outwear": "outer",
    "long_sleeved_outwear": "outer",
    "vest": "top",
    "sling": "top",
    "shorts": "bottom",
    "trousers": "bottom",
    "skirt": "bottom",
    "short_sleeved_dress": "onepiece",
    "long_sleeved_dress": "onepiece",
    "vest_dress": "onepiece",
    "sling_dress": "onepiece",
}

# Categories in multi-item annotation files, mapped to their sample quotas for a balanced training set.
CLOTHING_QUOTAS = {
    "short sleeve top": 1000,
    "long sleeve top": 1000,
    "short sleeve outwear": 1000,
    "long sleeve outwear": 543,
    "vest": 1000,
    "sling": 1000,
    "shorts": 1000,
    "trousers": 1000,
    "skirt": 1000,
    "short sleeve dress": 1000,
    "long sleeve dress": 1000,
    "vest dress": 1000,
    "sling dress": 1000,
}

# CIFAR-10 image classes, ordered by label index.
PICTURE_CLASSES = (
    "plane",
    "car",
    "bird",
    "cat",
    "deer",
    "dog",
    "frog",
    "horse",
    "ship",
    "truck",
)

# Wine lab measurements, and the features used to predict quality for each wine type.
WINE_MEASUREMENTS = (
    "alcohol",
    "volatile_acidity",
    "citric_acid",
    "sulphates",
    "density",
    "residual_sugar",
    "chlorides",
    "ph",
)
WINE_FEATURES = {
    "red": ("sulphates", "alcohol", "citric_acid", "volatile_acidity"),
    "white": ("density", "alcohol", "residual_sugar", "volatile_acidity", "chlorides"),
}
