"""Korean terms used in the source files and reports."""

# Mapping of source header to column name for each kind of file.
REQUIRED_HEADERS = {
    "school_info": {
        "학교명": "school_name",
        "학교종류명": "school_kind",
        "시도명": "region",
    },
    "school_counts": {
        "학교명": "school_name",
        "학생수(계)": "student_cnt",
        "제외여부": "excluded",
    },
    "meals": {
        "학교명": "school_name",
        "급식일자": "meal_date",
        "급식인원수": "actual_meal_cnt",
        "식사명": "menu_type",
    },
    "contracts": {
        "구매사명": "school_name",
        "출하자명": "supplier_name",
        "계약일자": "contract_date",
        "납품시작일자": "delivery_start",
        "납품종료일자": "delivery_end",
        "계약금액": "contract_amount",
    },
}
OPTIONAL_HEADERS = {
    "meals": {"잔반율": "waste_rate"},
    "contracts": {
        "계약명": "raw_contract_name",
        "구매사시도명": "school_region",
        "출하자시도명": "supplier_region",
    },
}

# The three school types and the school register's kinds that map to each.
SCHOOL_KINDS_BY_TYPE = {
    "초등학교": ("초등학교", "각종학교(초)", "평생학교(초)-3년6학기"),
    "중학교": ("중학교", "각종학교(중)"),
    "고등학교": (
        "고등학교",
        "각종학교(고)",
        "특성화고등학교",
        "자율고등학교",
        "특수목적고등학교",
    ),
}

# Mapping of contract title keyword to food category, in order of precedence.
TITLE_KEYWORDS = {
    "우유": "유제품",
    "난류": "난류",
    "계란": "난류",
    "김치": "김치",
    "수산": "수산물",
    "축산": "육류",
    "한우": "육류",
    "돼지": "육류",
    "닭": "육류",
    "두부": "두류",
    "콩": "두류",
    "잡곡": "곡류",
    "쌀": "곡류",
    "곡류": "곡류",
    "과일": "과일류",
    "가공": "가공식품",
    "농산": "채소류",
    "채소": "채소류",
}
DEFAULT_CATEGORY = "가공식품"

# Risk levels and their status labels and notes for reports.
NORMAL, CAUTION, AT_RISK = 0, 1, 2
RISK_STATUSES = {NORMAL: "정상", CAUTION: "주의", AT_RISK: "위험"}
RISK_NOTES = {
    NORMAL: "정상",
    CAUTION: "공급 주의 - 계약금액이 수요 대비 {warning:g}~{safe:g}%",
    AT_RISK: "공급 위험 - 계약금액이 수요 대비 {warning:g}% 미만",
}
