"""Insurance campaign configuration: keys, feature lists and category groupings.

Saved models were fitted on features derived from these lists, so a list must not change without
retraining, even where an entry looks odd.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

AS_OF = date(2021, 6, 30)
CURRENT_MODEL = "current"
PREVIOUS_MODEL = "previous"

# Natural keys that identify a person within each file.
CAMPAIGN_KEY = ("last_name", "first_name", "company_email")
MORTGAGE_KEY = ("full_name", "birth_date")

RESPONSE = "created_account"
LABEL = "target"
YES, NO = "Yes", "No"

# CSS class and column headers of the postal district table in the stored HTML pages.
LOOKUP_TABLE_CLASS = "wikitable sortable"
LOOKUP_TOWN_HEADER = "Post town"
LOOKUP_AREA_HEADER = "Postcode area"

# Postcode areas kept as separate categories.
KEPT_AREAS = ("EH", "SN", "LS", "148", "OX", "BS", "S", "LE", "SR", "WLN")
OTHER_AREAS = "Others"

# Education levels that are grouped or flagged.
EDUCATION_GROUPS = {
    "some_school": (
        "Preschool",
        "SN",
        "1st-4th",
        "5th-6th",
        "7th-8th",
        "9th",
        "10th",
        "11th",
        "Prof-school",
        "WLN",
    ),
    "assoc": ("Assoc-voc", "Assoc-acdm"),
}
GRADUATE_LEVELS = ("HS-grad", "Masters", "Doctorate")
POSTGRADUATE_LEVELS = ("Masters", "Doctorate")

# Job titles with historically high response rates.
FLAGGED_JOB_TITLES = (
    "Animator",
    "Associate Professor",
    "Chief Technology Officer",
    "Department Chair",
    "Forensic psychologist",
    "Head of Data Services",
    "Investment banker, operational",
    "Lead Data Scientist",
    "Multimedia specialist",
    "Osteopath",
    "Personnel officer",
    "President",
    "Prime Minister",
    "Scientist, research (medical)",
    "Sub",
)

MARRIED_PREFIX = "Married"
HOME_COUNTRY = "United Kingdom"

# Bin edges (in years) and labels for job tenure.
TENURE_EDGES = (0, 2, 5, 10, 65, 75)
TENURE_LABELS = ("Lt2", "2_5", "5_7", "7_10", "MT10")


@dataclass(frozen=True)
class FeatureSet:
    """Feature columns, in the order the model expects."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def without(self, excluded: Collection[str]) -> FeatureSet:
        return FeatureSet(
            tuple(name for name in self.categorical if name not in excluded),
            tuple(name for name in self.numeric if name not in excluded),
        )


FEATURES = FeatureSet(
    categorical=(
        "sex",
        "religion",
        "race",
        "native_country",
        "workclass",
        "marital_status_c",
        "relationship",
        "married_flg1",
        "interested_insurance_c",
        "area_c",
        "area_group_c",
        "post_town",
        "postcode_area",
        "native_uk",
        "edu_group_c",
        "education_c",
        "edu_grad_plus_fg",
        "edu_pgrad_plus_fg",
        "job_title_imp",
        "tenure_range1",
        "capital_gain_flg",
        "capital_loss_flg",
        "currency_pound_fg",
        "salary_frequency",
    ),
    numeric=(
        "age_c",
        "hours_per_week",
        "demographic_characteristic",
        "capital_gain",
        "capital_loss",
        "occupation_level_c",
        "education_num_c",
        "familiarity_fb_c",
        "view_fb_c",
        "time_curr_emp",
        "salary_calculated",
    ),
)

# Using these attributes to target a financial product can be unlawful discrimination.
PROTECTED_COLUMNS = ("sex", "religion", "race", "native_country")
SENSITIVE_FEATURES = (*PROTECTED_COLUMNS, "native_uk")
