"""ISO 3166-1 countries with their common, short and official English names."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Countries whose official name is a form-of-government prefix followed by the common name.
_OFFICIAL_NAME_PREFIXES = {
    "Arab Republic of": "EG",
    "Bolivarian Republic of": "VE",
    "Commonwealth of": "AU BS DM MP",
    "Democratic Republic of": "TL",
    "Democratic Socialist Republic of": "LK",
    "Eastern Republic of": "UY",
    "Federal Democratic Republic of": "ET NP",
    "Federal Republic of": "DE NG SO",
    "Federated States of": "FM",
    "Federative Republic of": "BR",
    "Grand Duchy of": "LU",
    "Hashemite Kingdom of": "JO",
    "Independent State of": "PG WS",
    "Islamic Republic of": "AF IR MR PK",
    "Kingdom of": "BE BH BT DK ES KH LS MA NL NO SA SE SZ TH TO",
    "People's Democratic Republic of": "DZ",
    "People's Republic of": "BD CN",
    "Plurinational State of": "BO",
    "Principality of": "AD LI MC",
    "Republic of": """
        AL AM AO AT AZ BA BG BI BJ BW BY CI CL CM CO CR CU CY DJ EC EE FI FJ GH GM GN GQ GT GW GY HN HR HT ID IN IQ IS
        KE KI KZ LR LT LV MD MG MH MK ML MT MU MV MW MZ NA NE NI NR PA PE PH PL PW PY RS RW SC SD SG SI SL SM SN SR SS
        SV TD TJ TN TT UG UZ VU YE ZA ZM ZW""",
    "State of": "ER IL KW LY QA",
    "Sultanate of": "OM",
    "Union of": "KM",
    "United Republic of": "TZ",
}

# Short and official names that do not follow the prefix pattern.
_COUNTRY_ALIASES = {
    "AR": ["Argentine Republic"],
    "BN": ["Brunei Darussalam"],
    "BQ": ["Bonaire, Sint Eustatius and Saba"],
    "CD": ["Democratic Republic of the Congo", "Congo, The Democratic Republic of the"],
    "CG": ["Congo", "Republic of the Congo"],
    "CH": ["Swiss Confederation"],
    "CI": ["Ivory Coast"],
    "CV": ["Cabo Verde", "Republic of Cabo Verde"],
    "CZ": ["Czech Republic"],
    "FK": ["Falkland Islands (Malvinas)"],
    "FR": ["French Republic"],
    "GA": ["Gabonese Republic"],
    "GB": ["United Kingdom of Great Britain and Northern Ireland", "Great Britain"],
    "GR": ["Hellenic Republic"],
    "HK": ["Hong Kong", "Hong Kong Special Administrative Region of China"],
    "HM": ["Heard Island and McDonald Islands"],
    "IT": ["Italian Republic"],
    "KG": ["Kyrgyz Republic"],
    "KP": [
        "Democratic People's Republic of Korea",
        "Korea, Democratic People's Republic of",
    ],
    "KR": ["Republic of Korea", "Korea, Republic of"],
    "LA": ["Lao People's Democratic Republic"],
    "LB": ["Lebanese Republic"],
    "MF": ["Saint Martin (French part)"],
    "MM": ["Myanmar", "Republic of the Union of Myanmar", "Burma"],
    "MO": ["Macao", "Macao Special Administrative Region of China"],
    "MX": ["United Mexican States"],
    "PN": ["Pitcairn"],
    "PS": ["Palestine", "State of Palestine", "Palestine, State of"],
    "PT": ["Portuguese Republic"],
    "RU": ["Russian Federation"],
    "SH": ["Saint Helena, Ascension and Tristan da Cunha"],
    "SK": ["Slovak Republic"],
    "ST": ["Sao Tome and Principe", "Democratic Republic of Sao Tome and Principe"],
    "SX": ["Sint Maarten (Dutch part)"],
    "SY": ["Syrian Arab Republic"],
    "SZ": ["Swaziland"],
    "TG": ["Togolese Republic"],
    "TL": ["East Timor"],
    "TR": ["Türkiye", "Republic of Türkiye", "Turkey"],
    "TW": ["Taiwan, Province of China"],
    "UM": ["United States Minor Outlying Islands"],
    "US": ["United States of America"],
    "VA": ["Holy See", "Holy See (Vatican City State)"],
    "VG": ["Virgin Islands, British"],
    "VI": ["Virgin Islands, U.S.", "Virgin Islands of the United States"],
    "VN": ["Viet Nam", "Socialist Republic of Viet Nam"],
}


def iso_country_lines(spark: SparkSession) -> DataFrame:
    """Build the country lookup table from Java's locale codes and common names, plus official names and aliases."""
    locale = getattr(spark._jvm, "java.util.Locale")
    prefix_by_code = {
        code: prefix
        for prefix, codes in _OFFICIAL_NAME_PREFIXES.items()
        for code in codes.split()
    }
    english, rows = locale.ENGLISH, []
    for code in locale.getISOCountries():
        country = locale("", code)
        display_name = country.getDisplayCountry(english)
        alpha3 = country.getISO3Country()
        common_name = (
            display_name.replace("&", "and").replace("St. ", "Saint ").replace("’", "'")
        )
        official_names = (
            [
                f"{prefix} {common_name}",
                f"{common_name}, {prefix}",
                f"{common_name} ({prefix})",
            ]
            if (prefix := prefix_by_code.get(code))
            else []
        )
        for name in (
            display_name,
            common_name,
            *official_names,
            *_COUNTRY_ALIASES.get(code, ()),
        ):
            # Remove any inner 'the' to match the normalized lookup keys.
            row = {
                "country_name": name.lower().replace(" the ", " "),
                "alpha2": code,
                "alpha3": alpha3,
            }
            rows.append({"line_no": len(rows), **row})
    return spark.createDataFrame(pa.Table.from_pylist(rows))
