"""Warehouse record columns, page-to-column mappings and input table schemas."""

# Warehouse record columns, in table order. All are strings.
RECORD_COLUMNS = tuple("""
    date_scraped source source_id ad_url ad_title ad_img record_id model_orig_variant
    make_orig model_orig model_orig_details price currency mileage mileage_unit production_year
    chassis_no engine_no body_no condition color_exterior color_interior country region
    location_country_code location_zip location_city bodystyle engine transmission drive_type
    gears driver_side auction_house auction_event kw hp cylinders_volume cylinders_number seats
    doors bodycolororiginal upholstery weight options description seller_id seller_isdealer
    seller_link seller_phone source_makeid source_modelid vehicle_type vehicle_hsntsn
    vehicle_originalmarket vehicle_hadaccident vehicle_hasfullservicehistory
    vehicle_noofpreviousowners seller_type seller_companyname
    """.split())

# Metadata columns that describe the crawl rather than the ad.
RUN_COLUMNS = ("date_scraped", "source", "currency", "mileage_unit")

# Columns that can be populated from an ad's card on a search results page.
CARD_COLUMNS = (
    "ad_url",
    "ad_title",
    "make_orig",
    "model_orig",
    "price",
    "mileage",
    "kw",
    "hp",
)

# JSON path to the ad document in a detail page's data script, and each column's relative path.
DOCUMENT_ROOT = "props.pageProps.listingDetails"
DOCUMENT_PATHS = {
    "record_id": "id",
    "ad_img": "images[0]",
    "make_orig": "vehicle.make",
    "model_orig": "vehicle.model",
    "model_orig_details": "vehicle.modelVersionInput",
    "price": "prices.public.priceRaw",
    "mileage": "vehicle.mileageInKmRaw",
    "production_year": "vehicle.firstRegistrationDateRaw",
    "color_exterior": "vehicle.bodyColor",
    "color_interior": "vehicle.upholsteryColor",
    "location_country_code": "location.countryCode",
    "location_zip": "location.zip",
    "location_city": "location.city",
    "bodystyle": "vehicle.bodyType",
    "transmission": "vehicle.transmissionType",
    "drive_type": "vehicle.driveTrain",
    "gears": "vehicle.gears",
    "kw": "vehicle.rawPowerInKw",
    "hp": "vehicle.rawPowerInHp",
    "cylinders_volume": "vehicle.rawDisplacementInCCM",
    "cylinders_number": "vehicle.cylinders",
    "seats": "vehicle.numberOfSeats",
    "doors": "vehicle.numberOfDoors",
    "bodycolororiginal": "vehicle.bodyColorOriginal",
    "upholstery": "vehicle.upholstery",
    "weight": "vehicle.weight",
    "options": "vehicle.equipment",
    "description": "description",
    "seller_id": "seller.id",
    "seller_isdealer": "seller.isDealer",
    "seller_link": "seller.links.infoPage",
    "seller_phone": "seller.phones[0].callTo",
    "source_makeid": "vehicle.makeId",
    "source_modelid": "vehicle.modelOrModelLineId",
    "vehicle_type": "vehicle.type",
    "vehicle_hsntsn": "vehicle.hsnTsn",
    "vehicle_originalmarket": "vehicle.originalMarket",
    "vehicle_hadaccident": "vehicle.hadAccident",
    "vehicle_hasfullservicehistory": "vehicle.hasFullServiceHistory",
    "vehicle_noofpreviousowners": "vehicle.noOfPreviousOwners",
    "seller_type": "seller.type",
    "seller_companyname": "seller.companyName",
}

# Labelled sections of a detail page. If two populate the same column, the later takes precedence.
EQUIPMENT_SECTION = "equipment-section"
SECTIONS = (
    "basic-details-section",
    "listing-history-section",
    "technical-details-section",
    EQUIPMENT_SECTION,
    "color-section",
    "seller-notes-section",
)

# Maps the labels displayed in those sections to column names.
SECTION_LABELS = {
    "Body type": "bodystyle",
    "Type": "condition",
    "Drivetrain": "drive_type",
    "Seats": "seats",
    "Doors": "doors",
    "Country version": "country",
    "Offer number": "source_id",
    "First registration": "production_year",
    "Gearbox": "transmission",
    "Engine size": "cylinders_volume",
    "Gears": "gears",
    "Cylinders": "cylinders_number",
    "Empty weight": "weight",
    "Manufacturer colour": "color_exterior",
    "Upholstery colour": "color_interior",
}

# Columns of an overflow report, which lists searches over the hit limit even at the finest split.
OVERFLOW_COLUMNS = ("make", "model", "year", "body_type", "gear")

RECORD_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)

_FETCH_LOG_SCHEMA = """
    fetch_id bigint, run_id bigint, fetched_at timestamp, url string, http_status int,
    attempts int, fetch_error string, html string
"""
_CSV_FILES_SCHEMA = (
    "file_id bigint, written_at timestamp, file_name string, csv_text string"
)

TABLE_SCHEMAS = {
    "taxonomy": "sheet_row string, make_name string, model_name string, scrape_setting string",
    "search_pages": _FETCH_LOG_SCHEMA,
    "detail_pages": _FETCH_LOG_SCHEMA,
    "listings": RECORD_SCHEMA,
    "staged_records": """
        row_id bigint, batch_id bigint, scraped_at timestamp, record_id string, make_orig string,
        model_orig string, ad_title string, price bigint, mileage bigint, kw double,
        production_year string, bodystyle string, transmission string, location_zip string,
        seller_id bigint, vehicle_hadaccident boolean, description string, ad_url string,
        page_no int
    """,
    "staged_files": _CSV_FILES_SCHEMA,
    "overflow_files": _CSV_FILES_SCHEMA,
    "broker_listings": """
        row_id bigint, record_id string, date_scraped string, make_orig string, model_orig string,
        price string, mileage string, production_year string, color_exterior string,
        location_country_code string, location_zip string, bodystyle string, transmission string,
        kw string, seller_id string, seller_type string
    """,
    "offers": """
        offer_id bigint, record_id string, seller_id bigint, make string, model string,
        first_reg_year int, body_type string, gear string, price bigint, mileage bigint, kw int,
        country string, damaged boolean, listed_at timestamp
    """,
}
