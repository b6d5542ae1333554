"""Fixed value lists that query results depend on."""

# The 50 US state names and the District of Columbia, alphabetical; flair must
# equal one of them exactly to count as a state.
US_STATES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "District of Columbia", "Florida", "Georgia",
    "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota",
    "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire",
    "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota",
    "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island",
    "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)

# The 46 listed company culture tags, in report column order, as
# (output column, tag value).  Columns are the tag with '-' read as '_', except
# that 'parents' is reported as ideal_for_parents.
CULTURE_TAGS = (
    ("agile_dev", "agile-dev"),
    ("benefit_company", "benefit-company"),
    ("bonded_by_product", "bonded-by-product"),
    ("continuous_delivery", "continuous-delivery"),
    ("creative_innovative", "creative-innovative"),
    ("cross_dep", "cross-dep"),
    ("customer_first", "customer-first"),
    ("data_driven", "data-driven"),
    ("diverse_team", "diverse-team"),
    ("engages_community", "engages-community"),
    ("engineering_driven", "engineering-driven"),
    ("eq_iq", "eq-iq"),
    ("fast_paced", "fast-paced"),
    ("feedback", "feedback"),
    ("flat_organization", "flat-organization"),
    ("flex_hours", "flex-hours"),
    ("friends_outside_work", "friends-outside-work"),
    ("good_beer", "good-beer"),
    ("impressive_teammates", "impressive-teammates"),
    ("inclusive", "inclusive"),
    ("internal_mobility", "internal-mobility"),
    ("internal_promotion", "internal-promotion"),
    ("interns", "interns"),
    ("junior_devs", "junior-devs"),
    ("light_meetings", "light-meetings"),
    ("lunch_together", "lunch-together"),
    ("many_hats", "many-hats"),
    ("new_tech", "new-tech"),
    ("office_layout", "office-layout"),
    ("open_communication", "open-communication"),
    ("open_source", "open-source"),
    ("pair_programs", "pair-programs"),
    ("ideal_for_parents", "parents"),
    ("personal_growth", "personal-growth"),
    ("physical_wellness", "physical-wellness"),
    ("product_driven", "product-driven"),
    ("project_ownership", "project-ownership"),
    ("psychologically_safe", "psychologically-safe"),
    ("quality_code", "quality-code"),
    ("rapid_growth", "rapid-growth"),
    ("remote_ok", "remote-ok"),
    ("retention", "retention"),
    ("risk_taking", "risk-taking"),
    ("safe_env", "safe-env"),
    ("team_oriented", "team-oriented"),
    ("worklife_balance", "worklife-balance"),
)

# Clause marks kept as tokens by the comment cleaner.
MARKS = ".!?,;:"

# Symbols removed at word edges by the comment cleaner: the printable ASCII
# punctuation other than the marks and the hyphen (25 characters).
SYMBOLS = "\"#$%&'()*+/<=>@[\\]^_`{|}~"

# All 32 printable ASCII punctuation characters; search terms lose them at both ends.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
