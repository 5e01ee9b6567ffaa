"""Data dictionary for the mart, including columns that need special handling in models."""

IDENTIFIER_COLUMNS = ("subs_id", "ctn", "imei", "tac", "cell_id", "cell_max")
SENSITIVE_COLUMNS = ("gender", "age")
HEAVY_TAILED_COLUMNS = (
    "revenue_total",
    "total_recharge",
    "balance_end",
    "usage_internet",
    "total_mou",
    "gm",
)

# Column name patterns by business domain; * is a wildcard, and the first match takes precedence.
DOMAINS = {
    "id_and_device": IDENTIFIER_COLUMNS,
    "dates": (
        "dt",
        "date_inactive",
        "date_lad",
        "price_change_date",
        "act_date",
        "date_abonka",
        "date_contract",
    ),
    "finance": ("revenue*", "gm*", "interconnect*", "*charge", "balance_end"),
    "usage": ("usage*", "count_sms", "total_mou"),
    "customer_and_tariff": (
        "status",
        "cust_level",
        "region",
        "region_cell",
        "price_plan",
        "price_plan_local",
        "periodicity",
        "orig_price_plan",
        "prev_price_plan",
    ),
    "technology": ("dev_name", "dev_type", "flag_device_4g", "os_name", "flag_4g"),
    "flags": (
        "active_ind",
        "flag_abonka",
        "tranz_flag",
        "first_sim",
        "app_user",
        "balance_user",
        "multiplay",
        "m2m_flag",
    ),
}

# Suggested features to derive once several months of data are available, with their source columns.
ENGINEERING_HINTS = {
    "days_since_event": (
        "act_date",
        "date_contract",
        "date_lad",
        "date_abonka",
        "price_change_date",
        "date_inactive",
    ),
    "payment_lags_and_trends": (
        "days_without_payment",
        "total_recharge",
        "count_recharge",
        "revenue_total",
        "revenue_abonka",
        "balance_end",
    ),
    "usage_trends_and_ratios": (
        "usage_internet",
        "usage_internet_lte",
        "usage_internet_3g",
        "usage_internet_2g",
        "total_mou",
        "count_sms",
        "usage_num_out",
        "usage_num_inc",
    ),
    "tariff_change_history": (
        "price_plan",
        "price_plan_local",
        "prev_price_plan",
        "orig_price_plan",
        "periodicity",
        "subscription_fee",
    ),
    "months_in_same_state": (
        "active_ind",
        "status",
        "flag_abonka",
        "tranz_flag",
        "first_sim",
        "app_user",
        "balance_user",
        "multiplay",
    ),
}

DESCRIPTIONS = {
    "dt": "First day of the month",
    "subs_id": "Subscription, the unit of assignment",
    "ctn": "Phone number",
    "cust_level": "Customer tier",
    "status": "State of the line",
    "region": "Region of most use",
    "region_cell": "Region of last use",
    "ivr_lang": "Menu language",
    "gender": "Gender on record",
    "age": "Age on record, as text",
    "price_plan": "Current tariff",
    "price_plan_local": "Local name of the current tariff",
    "prev_price_plan": "Previous tariff",
    "orig_price_plan": "First tariff",
    "periodicity": "Billing rhythm",
    "subscription_fee": "Fee of the tariff",
    "imei": "Serial number of the handset",
    "tac": "Model code of the handset",
    "dev_name": "Handset name",
    "dev_type": "Kind of handset",
    "os_name": "Operating system of the handset",
    "flag_device_4g": "Whether the handset supports 4G, as text",
    "cell_id": "Cell of last use",
    "cell_max": "Cell of most use",
    "active_ind": "Was active in the month",
    "flag_4g": "Uses 4G",
    "flag_abonka": "Paid the fee",
    "app_user": "Uses the self-service app",
    "tranz_flag": "Had a paid event",
    "balance_user": "Uses the balance service",
    "multiplay": "Uses several kinds of service",
    "first_sim": "The line is the subscriber's main one",
    "m2m_flag": "Machine-to-machine line",
    "date_inactive": "Day on which the line became inactive",
    "date_lad": "Day of last activity",
    "act_date": "Time of activation",
    "date_contract": "Time of the contract",
    "date_abonka": "Time of the last fee",
    "price_change_date": "Time of the last tariff change",
    "revenue_total_interconnect": "Revenue including payments from other networks",
    "revenue_total": "Revenue from the subscriber",
    "total_recharge": "Sum of top-ups",
    "count_recharge": "Number of top-ups",
    "balance_end": "Balance at the end of the month",
    "usage_internet": "Data used, in megabytes",
    "total_mou": "Minutes of calls",
    "count_sms": "Number of text messages",
    "lifetime_total": "Days since activation",
    "days_without_payment": "Days since the last payment",
    "gm": "Gross margin",
}

# Descriptions shared by families of detail columns, matched by name pattern.
FAMILY_DESCRIPTIONS = {
    "Number of calls, fees or add-ons of one kind": ("usage_num*", "usage*abonka*"),
    "Megabytes of one kind of data": ("usage*internet*",),
    "Minutes of one kind of call": ("usage*voice*",),
    "Settlement with other networks": ("interconnect*",),
    "Revenue from one kind of service": ("revenue*", "bundle*", "other_charges"),
}
