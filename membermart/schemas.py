"""Column lists and schemas of the raw feeds and the warehouse tables.

Feed fields are text exactly as sent, so every feed column is a string. The
warehouse keeps that text; only the payment history stores parsed money and
dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Tenant codes of the websites served by the warehouse.
WEBSITE_CODES = ("mall", "edu", "news", "game", "video", "music",
                 "travel", "health", "auto", "home", "sport", "kids")

# Raw feed fields, as the JSON objects carry them.
MEMBER_FEED_FIELDS = ("uid", "ad_id", "birthday", "dn", "email", "iconurl", "fullname",
                      "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
                      "phone", "qq", "register", "regupdatetime", "unitname", "userip",
                      "zipcode")
REGTYPE_FEED_FIELDS = ("uid", "appkey", "appregurl", "bdp_uuid", "createtime", "dn",
                       "domain", "isranreg", "regsource", "websiteid")
PAYMENT_FEED_FIELDS = ("uid", "dn", "paymoney", "siteid", "vip_id")
VIP_LEVEL_FEED_FIELDS = ("vip_id", "vip_level", "start_time", "end_time",
                         "last_modify_time", "max_free", "min_free", "next_level",
                         "operator", "discountval", "dn")
AD_FEED_FIELDS = ("adid", "adname", "dn")
WEBSITE_FEED_FIELDS = ("siteid", "sitename", "siteurl", "delete", "createtime",
                       "creator", "dn")
WXTYPE_FEED_FIELDS = ("wx_no", "app_id", "wx_name", "bind_source", "token_secret",
                      "createtime", "createtor", "dn")

# Per feed: its fields and the field a record cannot lack.
FEEDS = {
    "member": (MEMBER_FEED_FIELDS, "uid"),
    "regtype": (REGTYPE_FEED_FIELDS, "uid"),
    "payment": (PAYMENT_FEED_FIELDS, "uid"),
    "vip_level": (VIP_LEVEL_FEED_FIELDS, "vip_id"),
    "ad": (AD_FEED_FIELDS, "adid"),
    "website": (WEBSITE_FEED_FIELDS, "siteid"),
    "wxtype": (WXTYPE_FEED_FIELDS, "dn"),
}

# Base-layer tables, columns in write order.
MEMBER_COLUMNS = ("uid", "ad_id", "birthday", "email", "fullname", "iconurl", "lastlogin",
                  "mailaddr", "memberlevel", "password", "paymoney", "phone", "qq",
                  "register", "regupdatetime", "unitname", "userip", "zipcode", "time",
                  "website")
REGISTRATION_COLUMNS = ("uid", "appkey", "appregurl", "bdp_uuid", "createtime", "domain",
                        "isranreg", "regsource", "regsourcename", "websiteid", "time",
                        "website")
PAYMENT_COLUMNS = ("uid", "paymoney", "siteid", "vip_id", "time", "website")
VIP_LEVEL_COLUMNS = ("vip_id", "vip_level", "start_time", "end_time", "last_modify_time",
                     "max_free", "min_free", "next_level", "operator", "website")
AD_COLUMNS = ("adid", "adname", "website")
WEBSITE_COLUMNS = ("siteid", "sitename", "siteurl", "delete", "createtime", "creator",
                   "website")
WXTYPE_COLUMNS = ("bind_source", "app_id", "token_secret", "wx_name", "wx_no",
                  "createtor", "createtime", "website")

# The 42-column wide member table.
WIDE_COLUMNS = (
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel",
    "password", "paymoney", "phone", "qq", "register", "regupdatetime", "unitname",
    "userip", "zipcode", "time", "appkey", "appregurl", "bdp_uuid", "reg_createtime",
    "domain", "isranreg", "regsource", "regsourcename", "adname", "siteid", "sitename",
    "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level",
    "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free",
    "vip_min_free", "vip_next_level", "vip_operator", "website")

HISTORY_COLUMNS = ("uid", "paymoney", "vip_level", "start_time", "end_time", "website")


def text_schema(columns) -> T.StructType:
    """An all-string schema over the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


WIDE_SCHEMA = T.StructType([
    T.StructField(c, T.DecimalType(20, 4) if c == "paymoney" else T.StringType(), True)
    for c in WIDE_COLUMNS])

HISTORY_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType(), True),
    T.StructField("paymoney", T.DecimalType(38, 4), True),
    T.StructField("vip_level", T.StringType(), True),
    T.StructField("start_time", T.DateType(), True),
    T.StructField("end_time", T.DateType(), True),
    T.StructField("website", T.StringType(), True),
])

CUBE_SCHEMA = T.StructType([
    *text_schema(["grouped_by", "website", "regsourcename", "memberlevel", "vip_level"]),
    T.StructField("members", T.LongType()), T.StructField("members_with_revenue", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 4))])
