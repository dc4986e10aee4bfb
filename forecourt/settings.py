"""Deployment-specific configuration for the crawled site and the taxonomy sheet."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """Configuration for the crawled marketplace and its search limits.

    A search returns at most `hit_limit` ads, so a larger one is split by year (from `first_year`),
    body type and gearbox. The site returns its entire inventory for an unknown model, so a model
    search with more than `skip_above` hits is treated as this fallback and skipped.
    """

    base_url: str = "https://cars.example"
    source: str = "marketplace"
    currency: str = "Euro"
    mileage_unit: str = "KM"
    price_floor: int = 20_000
    hit_limit: int = 400
    skip_above: int = 100_000
    page_size: int = 20
    max_pages: int = 20
    first_year: int = 1940
    # Values of the site's body type and gearbox filters, as they appear in search URLs.
    body_types: tuple[str, ...] = (
        "compact",
        "convertible",
        "coupe",
        "suv%2Foff-road%2Fpick-up",
        "station-wagon",
        "sedans",
        "van",
        "transporter",
        "other",
    )
    gears: tuple[str, ...] = ("A", "M", "S")


@dataclass(frozen=True)
class Sheet:
    """The row range to read from the taxonomy sheet, and the year used for the 'All' setting.

    The year is independent of the system clock, so replaying a log reproduces its crawl plan.
    """

    current_year: int = 2024
    first_row: int = 1
    last_row: int = 12_666


DEFAULT_SITE = SiteConfig()
DEFAULT_SHEET = Sheet()
