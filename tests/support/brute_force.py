"""Brute-force reference implementation of the crawl, using the standard library HTML parser."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property
from html.parser import HTMLParser

from forecourt.plain_sql import plain_sql
from forecourt.plans.crawl_planning import crawl_plan
from forecourt.schema import DOCUMENT_PATHS, RECORD_COLUMNS, SECTION_LABELS, SECTIONS
from forecourt.settings import DEFAULT_SITE
from tests.support.builders import BASE_URL, make_search_url
from tests.support.folders import DataFolder

BOOLEAN_COLUMNS = ("vehicle_hadaccident", "vehicle_hasfullservicehistory")


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(
        self, tag: str, attributes: dict | None = None, css_class: str | None = None
    ) -> list:
        return [
            node
            for node in self.walk()
            if isinstance(node, Element)
            and node.tag == tag
            and (attributes or {}).items() <= node.attributes.items()
            and (
                css_class is None
                or css_class in node.attributes.get("class", "").split()
            )
        ]

    def texts(self) -> list[str]:
        return [node for node in self.walk() if isinstance(node, str)]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in ("br", "meta", "img", "p"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.handle_comment("")
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        siblings = self.open[-1].children
        if siblings and isinstance(siblings[-1], str):
            data = siblings.pop() + data
        siblings.append(data)

    def handle_comment(self, data):
        self.open[-1].children.append(Element("", {}))


@cache
def tree(markup: str) -> Element:
    builder = TreeBuilder()
    builder.feed(
        markup + "</script>" * (markup.count("<script") > markup.count("</script>"))
    )
    builder.close()
    return builder.open[0]


def readable(fetch: dict | None) -> bool:
    return bool(fetch and fetch["http_status"] == 200 and fetch["html"])


def is_probe(fetch: dict) -> bool:
    return not re.search(r"&page=\d+$", fetch["url"])


def hits(fetch: dict | None) -> int:
    headers = readable(fetch) and tree(fetch["html"]).all(
        "h1", {"data-testid": "list-header-title"}
    )
    count = (
        "".join(headers[0].texts()).split(" ")[0].replace(",", "") if headers else ""
    )
    return int(count) if re.fullmatch("[0-9]{1,9}", count) else -1


def cards(fetch: dict | None) -> list[dict]:
    parsed_cards = []
    for position, article in enumerate(
        tree(fetch["html"]).all("article") if readable(fetch) else [], 1
    ):
        hrefs = [
            a.attributes.get("href")
            for a in article.all("a", css_class="ListItem_title__ndA4s")
        ]
        titles = ["".join(h2.texts()).strip() for h2 in article.all("h2")]
        spans = article.all("span", {"data-testid": "VehicleDetails-speedometer"})
        power = spans and re.search(
            r"(\d+)\s*kW\s*\((\d+)\s*hp\)", "".join(spans[0].texts())
        )
        attr_columns = ("guid", "make_orig", "model_orig", "price", "mileage")
        parsed_cards.append(
            {name: fetch[name] for name in ("run_id", "fetch_id", "fetched_at")}
            | {
                name: article.attributes.get("data-" + name.removesuffix("_orig"))
                for name in attr_columns
            }
            | {
                "position": position,
                "ad_url": (
                    BASE_URL + hrefs[0] if hrefs and hrefs[0] is not None else None
                ),
                "ad_title": titles[0] if titles else None,
                "kw": power[1] if power else None,
                "hp": power[2] if power else None,
            }
        )
    return parsed_cards


def get_by_path(value, path: str):
    for key in path.replace("[0]", ".0").split("."):
        if key == "0":
            value = value[0] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


class DetailFetch:
    """A single parsed fetch of a detail page."""

    def __init__(self, fetch: dict | None):
        self.fetch, self.document = fetch, None
        self.status = self._read_document()
        self.has_json = self.status in ("ok", "no_key")

    def _read_document(self) -> str:
        if not readable(self.fetch):
            return "no_page"
        scripts = tree(self.fetch["html"]).all(
            "script", {"id": "__NEXT_DATA__", "type": "application/json"}
        )
        if not scripts:
            return "no_json"
        try:
            data = json.loads("".join(scripts[-1].texts()), parse_constant=int)
        except ValueError:
            return "bad_json"
        self.document = get_by_path(data, "props.pageProps.listingDetails")
        key = self.value("record_id")
        return (
            "ok"
            if isinstance(key, str) and key not in ("", "None", "null", "nan")
            else "no_key"
        )

    def value(self, column: str):
        value = (
            get_by_path(self.document, DOCUMENT_PATHS[column])
            if column in DOCUMENT_PATHS
            else None
        )
        return (
            self.value("model_orig_details")
            if column == "model_orig" and value in (None, "")
            else value
        )

    def text(self, column: str) -> str | None:
        value = self.value(column)
        if column == "description":
            return (
                " ".join(tree(value).texts())
                if value and isinstance(value, str)
                else None
            )
        if column == "options":
            return as_json(value) if isinstance(value, dict | list) else None
        return None if value is None or isinstance(value, dict | list) else str(value)

    def is_passed_over(self, column: str) -> bool:
        return self.value(column) == 0 and column not in BOOLEAN_COLUMNS

    @cached_property
    def pairs(self) -> list[dict]:
        pairs_by_key = {}
        for name in SECTIONS if readable(self.fetch) else []:
            for section in tree(self.fetch["html"]).all("section", {"data-cy": name})[
                :1
            ]:
                for pair_no, elements in enumerate(
                    zip(section.all("dt"), section.all("dd")), 1
                ):
                    label, value = (
                        "".join(text.strip() for text in element.texts())
                        for element in elements
                    )
                    pairs_by_key.pop((name, label), None)
                    pairs_by_key[name, label] = {
                        "section": name,
                        "label": label,
                        "value": value,
                        "pair_no": pair_no,
                    }
        return [self.fetch | pair for pair in pairs_by_key.values()]

    @cached_property
    def fields(self) -> dict[str, dict]:
        fields_by_column = {}
        for pair in self.pairs:
            column = SECTION_LABELS.get(pair["label"], pair["label"])
            if pair["section"] != "equipment-section" and column in set(
                RECORD_COLUMNS
            ) - {
                "options",
                "record_id",
            }:
                fields_by_column[column] = pair | {"column_name": column}
        return fields_by_column

    def choose(self, column: str, card: dict) -> tuple[str | None, str | None]:
        """Return (source, value) from the highest-priority source with a usable `column` value."""
        candidates = {
            "document": None if self.is_passed_over(column) else self.text(column),
            "card": card.get(column),
            "section": self.fields.get(column, {}).get("value"),
        }
        if column == "options":
            equipment = [
                pair for pair in self.pairs if pair["section"] == "equipment-section"
            ]
            candidates["section"] = as_json(
                {pair["label"]: pair["value"] for pair in equipment}
            )
        usable = [
            item
            for item in candidates.items()
            if item[1] not in (None, "", "None", "null")
        ]
        return usable[0] if usable else (None, None)

    def merged(self, card: dict) -> dict:
        metadata = {"source": "marketplace", "currency": "Euro", "mileage_unit": "KM"}
        metadata["date_scraped"] = self.fetch["fetched_at"].date().isoformat()
        return (
            card
            | {column: self.choose(column, card)[1] for column in RECORD_COLUMNS}
            | metadata
        )

    def stored(self, card: dict) -> dict:
        return {
            name: None if value in ("None", "nan") else value
            for name, value in self.merged(card).items()
        }


def as_json(container) -> str | None:
    return (
        json.dumps(container, ensure_ascii=False, separators=(",", ":"))
        if container
        else None
    )


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def card_order(card: dict) -> tuple:
    return card["fetched_at"], card["fetch_id"], card["position"]


@cache
class Crawl:
    """Reference replay of a crawl from the fetch logs in a data folder."""

    def __init__(self, folder: DataFolder):
        self.searches, self.details = (
            sorted(folder.rows(table), key=lambda fetch: fetch["fetch_id"])
            for table in ("search_pages", "detail_pages")
        )
        self.fetches = group_rows(self.searches + self.details, "run_id", "url")
        self.pages = [DetailFetch(fetch) for fetch in self.details]
        self.known = {row["record_id"] for row in folder.rows("listings")} - {None}
        self.models = sorted(
            folder.query(plain_sql(crawl_plan)), key=lambda model: model["plan_order"]
        )

    def last(self, run_id: int, url: str | None) -> dict | None:
        return self.fetches.get((run_id, url), [None])[-1]

    def leaves(self, test_mode: bool = False) -> list[dict]:
        leaves_by_key = {}

        def visit(run_id: int, model: dict, *facets) -> None:
            url = make_search_url(
                model["make_slug"], model["model_slug"], model["year_to"], *facets
            )
            count = hits(self.last(run_id, url))
            level = len(facets)
            if count > 400 and level < 3:
                for value in (
                    range(1940, model["year_to"] + 1),
                    DEFAULT_SITE.body_types,
                    "AMS",
                )[level]:
                    visit(run_id, model, *facets, value)
            elif count != 0:
                leaf = dict(
                    zip(("year", "body_type", "gear"), (*facets, None, None, None))
                )
                leaf |= {"run_id": run_id, "url": url, "level": level, "hits": count}
                leaf |= {"overflow": count > 400, "count_unknown": count == -1}
                leaves_by_key.setdefault((run_id, url), model | leaf)

        for run_id in {fetch["run_id"] for fetch in self.searches}:
            probed = [
                (model, hits(probe))
                for model in self.models
                if (
                    probe := self.last(
                        run_id,
                        make_search_url(
                            model["make_slug"], model["model_slug"], model["year_to"]
                        ),
                    )
                )
            ]
            eligible_models = [
                model for model, count in probed if count != 0 and count <= 100_000
            ]
            if test_mode:
                eligible_models = [
                    model
                    for model in eligible_models
                    if model["make"] == probed[0][0]["make"]
                ][:1]
            for model in eligible_models:
                visit(run_id, model)
        return list(leaves_by_key.values())

    @cached_property
    def walks(self) -> dict[tuple, dict]:
        searches = {
            (fetch["run_id"], fetch["url"].rpartition("&page=")[0])
            for fetch in self.searches
            if not is_probe(fetch)
        }
        return {search: self._walk(*search) for search in searches}

    def _walk(self, run_id: int, url: str) -> dict:
        first_fetch = self.fetches.get((run_id, f"{url}&page=1"), [None])[0]
        last_page = 20
        if readable(first_fetch):
            items = tree(first_fetch["html"]).all("li", css_class="pagination-item")
            labels = [
                "".join(button.texts())
                for item in items
                for button in item.all("button")
            ]
            last_page = max(
                (int(label) for label in labels if re.fullmatch("[0-9]+", label)),
                default=1,
            )
        search_cards = []
        pages_read = 0
        stop_reason = "complete"
        for page in range(1, last_page + 1):
            fetch = self.last(run_id, f"{url}&page={page}")
            if not cards(fetch):
                stop_reason = (
                    "missing"
                    if not fetch
                    else "empty" if readable(fetch) else "unreadable"
                )
                break
            search_cards += [card | {"page": page} for card in cards(fetch)]
            pages_read = page
        summary = {
            "run_id": run_id,
            "search_url": url,
            "last_page": last_page,
            "pages_read": pages_read,
        }
        return summary | {
            "cards": search_cards,
            "n_cards": len(search_cards),
            "stop_reason": stop_reason,
        }

    def cards_of(self, leaf: dict) -> list[dict]:
        pagination = self.walks.get((leaf["run_id"], leaf["url"]), {"cards": []})
        return [
            card | {"make": leaf["make"], "model": leaf["model"]}
            for card in pagination["cards"]
        ]

    def planned_cards(self, test_mode: bool = False) -> list[dict]:
        return [card for leaf in self.leaves(test_mode) for card in self.cards_of(leaf)]

    def links(self, skipped: set = frozenset()) -> list[dict]:
        """Deduplicate result page cards by (run_id, ad_url), keeping the first."""
        all_cards = [
            card
            for fetch in self.searches
            if not is_probe(fetch)
            for card in cards(fetch)
        ]
        eligible_cards = [
            card for card in all_cards if card["ad_url"] and card["guid"] not in skipped
        ]
        return [
            group[0] | {"n_cards": len(group)}
            for group in group_rows(eligible_cards, "run_id", "ad_url").values()
        ]

    def with_usable_page(self, card_rows: list[dict]) -> list[tuple[dict, DetailFetch]]:
        pairs = [
            (card, DetailFetch(self.last(card["run_id"], card["ad_url"])))
            for card in card_rows
        ]
        return [(card, page) for card, page in pairs if page.status == "ok"]

    def load(self, card_rows: list[dict], known: set) -> list[dict]:
        records = {}
        for card, page in self.with_usable_page(sorted(card_rows, key=card_order)):
            records.setdefault(page.value("record_id"), page.stored(card))
        return [
            record for record_id, record in records.items() if record_id not in known
        ]

    def daily_load(self, known: set, test_mode: bool = False) -> list[dict]:
        return self.load(
            [
                card
                for card in self.planned_cards(test_mode)
                if card["guid"] not in known
            ],
            known,
        )

    def features(self) -> list[dict]:
        valid_pages = [page for page in self.pages if page.status == "ok"]
        latest_pages = {
            page.value("record_id"): page
            for page in sorted(valid_pages, key=lambda page: page.fetch["fetched_at"])
        }
        feature_rows = {
            (record_id, category, entry)
            for record_id, page in latest_pages.items()
            for category, entry, source in option_entries(page.value("options"))
            if source == "document" and entry
        }
        return [
            dict(zip(("record_id", "category", "feature"), row)) for row in feature_rows
        ]


def option_entries(options) -> list[tuple[str, str, str]]:
    entries = []
    for category, content in options.items() if isinstance(options, dict) else []:
        if isinstance(content, str):
            entries.append((category, content, "section"))
        for item in content if isinstance(content, list) else []:
            if isinstance(get_by_path(item, "id"), str):
                entries.append((category, item["id"], "document"))
    return entries
