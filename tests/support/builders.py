"""Builders for synthetic pages and rows. All sites, sellers, phone numbers and ads are fake."""

import json
from datetime import UTC, datetime, timedelta

BASE_URL = "https://cars.example"
FEED_URL = f"{BASE_URL}/lst?atype=C&sort=age"
START_TIME = datetime(2024, 4, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def slug(name: str) -> str:
    return name.replace(" ", "-").replace("/", "%2F")


def make_search_url(
    make, model, year_to=2024, year=None, body_type=None, gear=None
) -> str:
    return (
        f"{BASE_URL}/lst/{make}/{model}"
        + (f"/bt_{body_type}" if body_type else "")
        + "?atype=C&cy=D%2CA%2CB%2CE%2CF%2CI%2CL%2CNL&damaged_listing=exclude&desc=1"
        + (f"&fregfrom={year}&fregto={year}" if year else f"&fregto={year_to}")
        + "&powertype=kw&pricefrom=20000&sort=age&ustate=N%2CU"
        + (f"&gear={gear}" if gear else "")
    )


def card(guid: str, link: str | None = None, price: str = "30000") -> str:
    return (
        f'<article data-guid="{guid}" data-make="card make" data-price="{price}" data-mileage="0">'
        f'<a class="ListItem_title__ndA4s" href="/offers/{link or guid}"><h2>Ad {guid}</h2></a>'
        '<span data-testid="VehicleDetails-speedometer">110 kW (150 hp)</span></article>'
    )


def search_page(hits: object = 1, cards=(), labels=()) -> str:
    buttons = "".join(
        f'<li class="x pagination-item"><button>{n}</button></li>' for n in labels
    )
    header = f'<h1 data-testid="list-header-title">{hits} Offers</h1>'
    return f"<html><body>{header}{''.join(cards)}<ul>{buttons}</ul></body></html>"


def data_script(text: str) -> str:
    return f'<script id="__NEXT_DATA__" type="application/json">{text}</script>'


def section(name: str, pairs) -> str:
    terms = "".join(f"<dt>{label}</dt><dd>{value}</dd>" for label, value in pairs)
    return f'<section data-cy="{name}-section"><dl>{terms}</dl></section>'


def detail_page(document: object, *sections: str) -> str:
    data = json.dumps({"props": {"pageProps": {"listingDetails": document}}}).replace(
        "</", r"<\/"
    )
    return f"<html><body>{''.join(sections)}{data_script(data)}</body></html>"


def fetch(url: str, html: str | None, **columns) -> dict:
    return {
        "run_id": 1,
        "url": url,
        "http_status": 200,
        "attempts": 1,
        "html": html,
    } | columns


def fetch_log(*fetches: dict) -> list[dict]:
    """Build a fetch log, defaulting to sequential IDs from 1 and timestamps one second apart."""
    return [
        {"fetch_id": n, "fetched_at": at(n)} | row for n, row in enumerate(fetches, 1)
    ]


def sheet(*rows: tuple) -> list[dict]:
    columns = ("sheet_row", "make_name", "model_name", "scrape_setting")
    return [dict(zip(columns, (str(n), *row))) for n, row in enumerate(rows, 1)]


def listing(record_id: str | None, **columns) -> dict:
    metadata = {
        "date_scraped": "2024-01-15",
        "source": "marketplace",
        "currency": "Euro",
        "mileage_unit": "KM",
    }
    return (
        metadata
        | {"record_id": record_id, "ad_url": f"{BASE_URL}/offers/{record_id}"}
        | columns
    )


def offer(offer_id: int, **columns) -> dict:
    vehicle = {
        "make": "Alva",
        "model": "One",
        "first_reg_year": 1990,
        "body_type": "coupe",
        "gear": "M",
    }
    details = {
        "price": 30_000,
        "mileage": 50_000,
        "kw": 100,
        "listed_at": at(-86_400 * 100),
    }
    return (
        {"offer_id": offer_id, "record_id": f"ad{offer_id}"}
        | vehicle
        | details
        | columns
    )
