"""Classification rules and planning constants.

Every classifier here is ordered: the first matching rule wins. The values are
the business rules the reports are defined by; callers may pass their own
tuples of the same shape to any operator that takes ``rules``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

# Reporting window floor: events and search rows before this day are ignored.
WINDOW_START = date(2026, 1, 1)
WINDOW_START_YYYYMMDD = "20260101"

# As-of instant used by the lead, tracker and freshness reports.
AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)

# The four v2 regions, in report order, and the pseudo-scope that sums them.
REGIONS = ("USA", "MENA", "Europe", "RoW")
ALL_SCOPE = "All"
SCOPES = REGIONS + (ALL_SCOPE,)

# v2 regions by English country name, as analytics hits report them.
USA_COUNTRY_NAMES = ("United States",)
MENA_COUNTRY_NAMES = (
    "United Arab Emirates", "Saudi Arabia", "Egypt", "Qatar", "Kuwait",
    "Bahrain", "Oman", "Jordan", "Lebanon", "Iraq", "Morocco", "Tunisia", "Algeria",
    "Israel", "Palestine", "Yemen", "Libya", "Syria",
)
EUROPE_COUNTRY_NAMES = (
    "United Kingdom", "Germany", "Netherlands", "Ireland", "France", "Spain",
    "Italy", "Poland", "Belgium", "Sweden", "Switzerland", "Denmark", "Norway", "Austria",
    "Portugal", "Finland", "Czechia", "Romania", "Greece", "Hungary", "Ukraine", "Latvia",
    "Lithuania", "Estonia", "Luxembourg", "Bulgaria", "Croatia", "Slovakia", "Slovenia",
    "Serbia", "Iceland",
)

# v2 regions by lower-case ISO 3166 alpha-3 code, as search exports report them.
USA_COUNTRY_CODES = ("usa",)
MENA_COUNTRY_CODES = (
    "are", "sau", "egy", "qat", "kwt", "bhr", "omn", "jor", "lbn", "irq", "mar",
    "tun", "dza", "isr", "pse", "yem", "lby", "syr",
)
EUROPE_COUNTRY_CODES = (
    "gbr", "deu", "nld", "irl", "fra", "esp", "ita", "pol", "bel", "swe", "che",
    "dnk", "nor", "aut", "prt", "fin", "cze", "rou", "grc", "hun", "ukr", "lva", "ltu", "est",
    "lux", "bgr", "hrv", "svk", "svn", "srb", "isl",
)

REGION_BY_COUNTRY_NAME = (
    ("USA", USA_COUNTRY_NAMES),
    ("MENA", MENA_COUNTRY_NAMES),
    ("Europe", EUROPE_COUNTRY_NAMES),
)
REGION_BY_COUNTRY_CODE = (
    ("USA", USA_COUNTRY_CODES),
    ("MENA", MENA_COUNTRY_CODES),
    ("Europe", EUROPE_COUNTRY_CODES),
)
OTHER_REGION = "RoW"

# v1 markets: trimmed English country name to market; anything else is Other.
MARKET_BY_COUNTRY = (
    ("United States", "USA"),
    ("United Kingdom", "UK"),
    ("Canada", "Canada"),
    ("Australia", "Australia"),
    ("United Arab Emirates", "Middle East"),
    ("Saudi Arabia", "Middle East"),
    ("Qatar", "Middle East"),
    ("Kuwait", "Middle East"),
    ("Bahrain", "Middle East"),
    ("Oman", "Middle East"),
    ("Pakistan", "South Asia"),
    ("India", "South Asia"),
    ("Bangladesh", "South Asia"),
    ("Germany", "Europe"),
    ("France", "Europe"),
    ("Netherlands", "Europe"),
    ("Ireland", "Europe"),
    ("Spain", "Europe"),
    ("Italy", "Europe"),
    ("Singapore", "APAC"),
    ("Malaysia", "APAC"),
    ("Philippines", "APAC"),
)
OTHER_MARKET = "Other"
MARKETS = ("USA", "UK", "Canada", "Australia", "Middle East", "South Asia", "Europe", "APAC", "Other")

# v2 content categories: (label, Java regex on the normalized path), first match wins.
# The empty path and "/" are Home/Root; no match (or a null path) is Other Content.
HOME_CATEGORY = "Home/Root"
OTHER_CONTENT_CATEGORY = "Other Content"
CATEGORY_PATTERNS = (
    ("Service Pages", r"^/services"),
    ("Blogs", r"^/blogs?(/|$)"),
    ("Webinars", r"^/webinars?(/|$)"),
    ("White Papers & Reports", r"^/white-papers?(/|$)"),
    ("Podcasts", r"^/podcast"),
    ("Other/Corporate",
     r"^/(about|company|careers|contact|our-customers|how-we-work|press-kit|leadership|partners|our-team)"),
)

# v1 content categories: (leading path segment, label), first match wins.
CATEGORY_PREFIXES = (
    ("/blog", "Blogs"),
    ("/blogs", "Blogs"),
    ("/case-studies", "Case Studies"),
    ("/case-study", "Case Studies"),
    ("/portfolio", "Case Studies"),
    ("/services", "Services"),
    ("/solutions", "Solutions"),
    ("/industries", "Industries"),
    ("/technologies", "Technologies"),
    ("/about", "Company"),
    ("/careers", "Company"),
    ("/contact", "Company"),
    ("/resources", "Resources"),
    ("/ebooks", "Resources"),
    ("/whitepapers", "Resources"),
)
V1_HOME_CATEGORY = "Homepage"
V1_OTHER_CATEGORY = "Other"

# v2 assistants: (label, substrings of the lower-cased traffic source), first match wins.
ASSISTANT_PATTERNS = (
    ("ChatGPT", ("chatgpt", "chat.openai", "openai")),
    ("Gemini", ("gemini", "bard.google")),
    ("Claude", ("claude",)),
    ("Perplexity", ("perplexity",)),
    ("Copilot", ("copilot", "bing.com/chat", "bingchat")),
)
ASSISTANTS = tuple(label for label, _ in ASSISTANT_PATTERNS)

# v1 assistant referrer hosts, matched exactly against the traffic source.
ASSISTANT_HOSTS = (
    ("chatgpt.com", "ChatGPT"),
    ("chat.openai.com", "ChatGPT"),
    ("openai.com", "ChatGPT"),
    ("perplexity.ai", "Perplexity"),
    ("gemini.google.com", "Gemini"),
    ("bard.google.com", "Gemini"),
    ("claude.ai", "Claude"),
    ("copilot.microsoft.com", "Copilot"),
)

# Conversion event names: v2 counts form submissions, v1 counts all three.
V2_CONVERSION_EVENTS = ("form_submit",)
V1_CONVERSION_EVENTS = ("generate_lead", "form_submit", "contact")

# Lead asset types: (label, keywords found in the lower-cased description), first match wins.
ASSET_TYPE_KEYWORDS = (
    ("Webinar", ("webinar",)),
    ("Contact Us", ("contact",)),
    ("White Paper", ("white paper", "whitepaper")),
    ("eBook", ("e-book", "ebook", "playbook", "guide")),
    ("Report", ("report",)),
    ("Case Study", ("case study",)),
    ("Panel Talk", ("panel",)),
    ("Newsletter", ("newsletter", "subscribe")),
)
OTHER_ASSET_TYPE = "Other"
LEAD_SEGMENTS = ("Genuine", "Internal", "Spam")

# Form-notification mail.
FORM_SUBJECT_MARKER = "new form entry"
FORM_SUBJECT_PREFIX_REGEX = r"(?i)^New Form Entry:"
FORM_SENDER_MARKER = "forms@notify."
LEAD_EMAIL_REGEX = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
INBOUND_LOOKBACK_DAYS = 180

# Tracker sheets: header search depth and column aliases per field, in order.
TRACKER_HEADER_SCAN_ROWS = 6
TRACKER_FIELD_ALIASES = (
    ("email", ("email",)),
    ("name", ("name", "full name", "contact")),
    ("company", ("company", "account", "organization")),
    ("status", ("status", "stage", "disposition")),
    ("owner", ("owner", "sdr", "rep", "assigned")),
)
TRACKER_EMAIL_REGEX = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# An MQL status counts as converted when it contains one of these, in any case.
CONVERTED_STATUS_MARKERS = ("qualif", "won", "convert", "closed")

# Keyword research.
SEO_OK_STATUS = 20000
SERP_TOP_K = 10
COMPETITOR_PAGES = 8
COMPETITOR_TEXT_CHARS = 6000
PAGE_TEXT_CHARS = 7000
BACKLINK_COMPETITORS = 2
BACKLINK_TOP_K = 30
TERM_GAP_MIN_COMPETITORS = 2
TERM_GAP_TOP_K = 25
GAP_NOTE = "Could not parse model output"
GAP_RAW_CHARS = 500

# Loader freshness.
STALE_AFTER_HOURS = 30

# Date range used by the range reports when none is given.
RANGE_START = date(2026, 2, 10)
RANGE_END = date(2026, 4, 20)
# Month range of the v1 windowed funnel when none is given (months inclusive).
FUNNEL_START = date(2026, 2, 1)
FUNNEL_END = date(2026, 5, 1)
# A range with at most this many observed days is trended by day, else by month.
DAILY_TREND_MAX_DAYS = 62
# Months of the served traffic slice.
SLICE_START = date(2026, 2, 1)
SLICE_END = date(2026, 4, 1)
# A range short enough for daily views.
SHORT_RANGE = (date(2026, 6, 1), date(2026, 6, 14))


@dataclass(frozen=True)
class Scenario:
    """A growth-planning preset."""

    scenario: str
    target_pct: float
    fixes_per_month: int
    capture_pct: float
    articles_per_month: int


# Planning presets: target growth %, page fixes per month, capture %, articles per month.
SCENARIOS = (
    Scenario("Conservative", 10.0, 6, 30.0, 3),
    Scenario("Balanced", 20.0, 6, 25.0, 5),
    Scenario("Aggressive", 45.0, 6, 20.0, 8),
)
# Article yield assumed when a scope has no measured yield.
DEFAULT_ARTICLE_YIELD = 3.9
# Extra conversion rate assumed by the lead-lift estimate.
CONVERSION_RATE_GAIN = 0.002
# Forecast growth of the first planned month.
FIRST_MONTH_GROWTH = 1.04
# Article yield: minimum organic sessions an article must total to count.
ARTICLE_MIN_SESSIONS = 6
ARTICLE_PATH_REGEX = r"^/blog/[a-z]"
# Months averaged by the organic baseline.
BASELINE_MONTHS = 3
# Search fix list: months the window totals are divided by, and thresholds.
ACTION_MONTHS = 6
REVIEW_MONTH = date(2026, 6, 1)
ACTION_MIN_MONTHLY_IMPRESSIONS = 100
ACTION_MAX_CTR = 0.03
ACTION_MAX_POSITION = 20
ACTION_TARGET_CTR = 0.04
ACTION_TOP_K = 15
# Gap candidates per scope and the impressions they must reach.
GAP_CANDIDATES_K = 25
GAP_MIN_IMPRESSIONS = 300
RANGE_OPPORTUNITIES_K = 15
# v1 content gap mart.
QUERY_MIN_IMPRESSIONS = 50
QUERY_TOP_K = 500
# v1 top pages mart.
MARKET_TOP_PAGES_K = 50
# Top pages per region and category, top AI pages, page queries.
TOP_PAGES_K = 8
AI_TOP_PAGES_K = 15
PAGE_QUERIES_K = 25
# Lead reports.
TOP_LEAD_ASSETS_K = 12
LEAD_ASSET_CHARS = 60
RECENT_LEADS_K = 200
