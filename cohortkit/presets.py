"""Preset rules: code lists, dates and labels that configure the operators.

Every value here is data that the results depend on. Operators take these as
defaults and accept replacements as arguments.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Six-digit occupation codes of defence work (ANZSCO 2006).
DEFENCE_OCCUPATIONS = ("441111", "139211", "139111", "111212")
# Industry code of defence (ANZSIC 2006).
DEFENCE_INDUSTRY = "O760000"
# Labour force survey codes before 2009: occupation (NZSCO 1999) and industry (ANZSIC 1996).
HLFS_OLD_OCCUPATION = "011"
HLFS_OLD_INDUSTRY = "M820"
HLFS_OLD_STANDARD_END = dt.date(2009, 1, 1)      # records before this use the old columns
HLFS_SIX_DIGIT_FROM = dt.date(2016, 4, 1)        # six-digit occupation codes after this date

# Evidence source tags, keyed by survey collection and by registration kind.
SURVEY_SOURCE_TAGS = {"CEN2013": "CEN13", "CEN2018": "CEN18", "GSS": "GSS18", "HLFS": "HLFS"}
REGISTRATION_SOURCE_TAGS = {"birth": "BIR", "marriage": "MAR", "civil_union": "CIV",
                            "death": "DEA"}
# Occupation and industry coding standards of labour force survey records.
HLFS_STANDARDS = {
    "occ_old": "NZSCO 1999 3-digit", "occ_three": "ANZSCO 2006 3-digit",
    "occ_six": "ANZSCO 2006 6-digit", "ind_old": "ANZSIC 1996", "ind_new": "ANZSIC 2006",
}

# Census days used to date census awards.
CENSUS_AWARD_DAYS = {"CEN2013": dt.date(2013, 3, 5), "CEN2018": dt.date(2018, 3, 6)}
CENSUS_AWARD_TAGS = {"CEN2013": "cen2013", "CEN2018": "cen2018"}
# Census day used to date 2018 census disability answers.
CENSUS_DISABILITY_DAY = dt.date(2018, 3, 5)

# Payroll: the defence employer, the smallest amount that counts, and the report cutoffs.
DEFENCE_EMPLOYER = 4400000001
MIN_PAYMENT = Decimal("5.00")
CURRENT_EMPLOYEE_FROM = dt.date(2021, 5, 1)
ACTIVITY_YEARS = {"employee2019": 2019, "employee2021": 2021}
STATUS_CUTOFFS = {"status_2019": dt.date(2019, 1, 1), "status_1_year_2019": dt.date(2018, 1, 1),
                  "status_2021": dt.date(2021, 1, 1), "status_1_year_2021": dt.date(2020, 1, 1)}
MODAL_EMPLOYER_MONTH = dt.date(2018, 3, 31)

# Service-related benefit codes by tier: 1 main benefit, 2 supplementary, 3 lump sum.
BENEFIT_TIER_CODES = {
    1: ("181",),
    2: ("202", "208", "209", "210", "271"),
    3: ("250", "260", "263", "270", "271", "272"),
}

# Disability answers to the 0/1/2 scale.
CENSUS_DIFFICULTY_SCALE = {"1": 0, "2": 1, "3": 2, "4": 2}
SURVEY_DIFFICULTY_SCALE = {"11": 0, "12": 1, "13": 2, "14": 2}
# Census age codes of young children, who are not asked the difficulty questions.
CENSUS_EXCLUDED_AGES = ("000", "001", "002", "003", "004")
EXCLUDED_ASSESSMENT_TYPE = "CA"
MEASURES = ("hearing", "seeing", "walking", "remembering", "washing", "communication")
# Disability support need codes that mark a severe difficulty, by measure.
SUPPORT_NEED_CODES = {
    "dv_hearing": (1003, 1004),
    "dv_seeing": (1001, 1002),
    "dv_walking": (1101, 1102, 1103, 1111),
    "dv_remembering": (1201, 1202, 1203, 1208, 1299),
    "dv_washing": (1402, 1403, 1404, 1405),
    "dv_communication": (1005, 1006, 1801, 1803),
}

# School leaver attainment codes to qualification levels 1 to 4.
LEAVER_LEVEL_CODES = {
    1: (13, 14, 15, 16, 17, 60, 70, 80, 90),
    2: (4, 24, 25, 26, 27, 61, 71, 81, 91),
    3: (33, 34, 35, 36, 37, 40, 62, 72, 82, 92),
    4: (43,),
}
LEAVER_ELIGIBILITY = "DOMESTIC"
LEAVER_YEAR_LEVELS = (12, 16)
# Level given to an overseas qualification: below every local level.
OVERSEAS_LEVEL = -1
# Qualification bands of the panel.
LEVEL_BANDS = {"qual_level__1_3": (1, 3), "qual_level__4_6": (4, 6), "qual_level__7_10": (7, 10)}
PANEL_QUARTERS = tuple(dt.date(y, m, 1) for y, m in
                       [(2020, 7), (2020, 10), (2021, 1), (2021, 4), (2021, 7), (2021, 10),
                        (2022, 1), (2022, 4), (2022, 7)])

# Coverage report.
REPORT_YEAR = 2021
AGE_CAP = 90

# Analysis dataset: its years, and the age from which people are compared separately.
ANALYSIS_YEARS = (2019, 2021)
OLDER_FROM = 65
ETHNICITY_LABELS = ("European", "Maori", "Pacific", "Asian", "MELAA", "Other")
