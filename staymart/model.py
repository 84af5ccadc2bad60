"""Hotel warehouse schema: the flat booking export, ten dimensions, the reservation fact and its room bridge table."""

from staymart.schema import Field, Table


def _export_text_field(name: str) -> Field:
    return Field(name, "string", length=255)


# The 36 columns of a booking export, in file order.
BOOKING_FIELDS = (
    _export_text_field("hotel"),
    Field("is_canceled", "int"),
    Field("lead_time", "int"),
    Field("arrival_date_year", "int"),
    _export_text_field("arrival_date_month"),
    Field("arrival_date_week_number", "int"),
    Field("arrival_date_day_of_month", "int"),
    Field("stays_in_weekend_nights", "int"),
    Field("stays_in_week_nights", "int"),
    Field("adults", "int"),
    _export_text_field("children"),
    _export_text_field("babies"),
    _export_text_field("meal"),
    _export_text_field("country"),
    _export_text_field("market_segment"),
    _export_text_field("distribution_channel"),
    Field("is_repeated_guest", "tinyint"),
    Field("previous_cancellations", "int"),
    Field("previous_bookings_not_canceled", "int"),
    _export_text_field("reserved_room_type"),
    _export_text_field("assigned_room_type"),
    Field("booking_changes", "int"),
    _export_text_field("deposit_type"),
    _export_text_field("agent"),
    _export_text_field("company"),
    Field("days_in_waiting_list", "int"),
    _export_text_field("customer_type"),
    Field("adr", "decimal(10,2)"),
    Field("required_car_parking_spaces", "int"),
    Field("total_of_special_requests", "int"),
    _export_text_field("reservation_status"),
    _export_text_field("reservation_status_date"),
    _export_text_field("name"),
    _export_text_field("email"),
    _export_text_field("phone_number"),
    _export_text_field("credit_card"),
)
BOOKING_COLUMNS = [field.name for field in BOOKING_FIELDS]

# A booking's unique position in the load. Used as the tiebreaker everywhere, so results never depend on partitioning.
SRC_ROW = Field("src_row", "bigint")
FILE_NAME = Field("file_name", "string")

STAGING = Table(
    "staging_reservations", (SRC_ROW, *BOOKING_FIELDS), lineage=(FILE_NAME,)
)

# Each CDC message carries the full after-image of the booking.
BOOKING_FEED = Table(
    "booking_feed",
    (
        Field("message_id", "bigint", required=True),
        Field("booking_ref", "bigint", required=True),
        Field("change_kind", "string", required=True),
        Field("changed_at", "timestamp", required=True),
        Field("sent_at", "timestamp", required=True),
        *BOOKING_FIELDS,
    ),
    key=("message_id",),
)

COUNTRY = Table(
    "country",
    (
        Field("country_id", "string", required=True, length=3),
        Field("country_name", "string", length=90),
    ),
    key=("country_id",),
    lineage=(FILE_NAME,),
)

MARKET_SEGMENT = Table(
    "market_segment",
    (
        Field("ms_id", "bigint", required=True),
        Field("ms_name", "string", required=True, length=50),
        Field("ms_discount", "decimal(3,2)", required=True, default=0),
    ),
    key=("ms_id",),
    lineage=(SRC_ROW,),
)

DISTRIBUTION_CHANNEL = Table(
    "distribution_channel",
    (
        Field("dc_id", "bigint", required=True),
        Field("dc_name", "string", required=True, length=50),
    ),
    key=("dc_id",),
    lineage=(SRC_ROW,),
)

AGENT = Table(
    "agent",
    (
        Field("agent_id", "bigint", required=True),
        Field("agent_code", "string", length=10),
    ),
    key=("agent_id",),
    lineage=(SRC_ROW,),
)

MEAL = Table(
    "meal",
    (
        Field("meal_id", "bigint", required=True),
        Field("meal_code", "string", required=True, length=2),
        Field("meal_cost", "decimal(5,2)", required=True, default=0),
        Field("meal_descr", "string", required=True, length=100, default=""),
    ),
    key=("meal_id",),
    lineage=(SRC_ROW,),
)

CUSTOMER_TYPE = Table(
    "customer_type",
    (
        Field("ct_id", "bigint", required=True),
        Field("ct_code", "string", required=True, length=50),
    ),
    key=("ct_id",),
    lineage=(SRC_ROW,),
)

HOTEL = Table(
    "hotel",
    (
        Field("hotel_id", "bigint", required=True),
        Field("hotel_name", "string", required=True, length=100),
    ),
    key=("hotel_id",),
    lineage=(SRC_ROW,),
)

# Room type is a role-playing dimension: a booking references it once per role.
ROOM_ROLES = ("reserved", "assigned")

# Room codes are scoped to a hotel.
ROOM_TYPE = Table(
    "room_type",
    (
        Field("room_id", "bigint", required=True),
        Field("room_code", "string", required=True, length=3),
        Field("hotel_id", "bigint", required=True, parent=HOTEL),
    ),
    key=("room_id",),
    lineage=(SRC_ROW, Field("staged_hotel", "string")),
)

COMPANY = Table(
    "company",
    (Field("company_id", "bigint", required=True),),
    key=("company_id",),
    lineage=(SRC_ROW,),
)

# The full name is kept as lineage because bookings are matched to customers on it, not on its parsed parts.
CUSTOMER = Table(
    "customer",
    (
        Field("customer_id", "bigint", required=True),
        Field("c_first_name", "string", required=True, length=50),
        Field("c_last_name", "string", required=True, length=50),
        Field("c_email", "string", length=254),
        Field("c_phone_no", "string", length=20),
        Field("c_credit_last", "string", length=4),
        Field("c_completed_book", "int", default=0),
        Field("c_cancelled_book", "int", default=0),
        Field("country_id", "string", parent=COUNTRY),
    ),
    key=("customer_id",),
    lineage=(
        SRC_ROW,
        Field("name", "string"),
        Field("first_seen", "struct<src_row:bigint,name:string,email:string>"),
    ),
)

# There is no hotel column: the hotel is derived from the reserved room.
RESERVATION = Table(
    "reservation",
    (
        Field("reservation_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True, parent=CUSTOMER),
        Field("ms_id", "bigint", parent=MARKET_SEGMENT),
        Field("dc_id", "bigint", parent=DISTRIBUTION_CHANNEL),
        Field("agent_id", "bigint", parent=AGENT),
        Field("deposit_type", "string", required=True, length=20),
        Field("reservation_status", "string", required=True, length=20),
        Field("reservation_status_date", "date"),
        Field("guest_babies", "int", default=0),
        Field("guest_children", "int", default=0),
        Field("guest_adults", "int", required=True),
        Field("arrival_date", "date", required=True),
        Field("booking_date", "date", required=True),
        Field("is_cancelled", "boolean", required=True, default=False),
        Field("days_waiting_list", "int"),
        Field("booking_changes", "int", default=0),
        Field("req_car_parking", "int", default=0),
        Field("special_req", "int", default=0),
        Field("adr", "decimal(10,2)"),
        Field("company_id", "bigint", parent=COMPANY),
        Field("meal_id", "bigint", parent=MEAL),
        Field("ct_id", "bigint", parent=CUSTOMER_TYPE),
        Field("departure_date", "date", required=True),
        Field("assigned_room_id", "bigint", parent=ROOM_TYPE),
        Field("reserved_room_id", "bigint", required=True, parent=ROOM_TYPE),
    ),
    key=("reservation_id",),
    lineage=(SRC_ROW,),
)

RESERVATION_ROOM = Table(
    "reservation_room",
    (
        Field("reservation_id", "bigint", required=True, parent=RESERVATION),
        Field("reserved_room", "bigint", required=True, parent=ROOM_TYPE),
        Field("assigned_room", "bigint", parent=ROOM_TYPE),
    ),
    key=("reservation_id", "reserved_room"),
    lineage=(SRC_ROW,),
)

# Latest message and surrogate key per changed booking, retained after deletes. ``built_id`` is the key from the build.
BOOKING_VERSIONS = Table(
    "booking_versions",
    (
        SRC_ROW,
        BOOKING_FEED["message_id"],
        BOOKING_FEED["changed_at"],
        RESERVATION["reservation_id"],
        Field("built_id", "bigint"),
    ),
    key=("src_row",),
)

# The tables that have foreign keys.
CHILD_TABLES = (ROOM_TYPE, CUSTOMER, RESERVATION, RESERVATION_ROOM)
