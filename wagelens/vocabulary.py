"""Keyword lists and thresholds for parsing job cards."""

from __future__ import annotations

from dataclasses import dataclass

# Cities recognised during cleaning, highest priority first.
CITIES = (
    "南京",
    "北京",
    "上海",
    "广州",
    "深圳",
    "杭州",
    "成都",
    "武汉",
    "西安",
    "苏州",
    "长沙",
    "重庆",
    "合肥",
)

# Cities matched during capture to derive a best-effort city hint.
HINT_CITIES = (
    "北京",
    "上海",
    "广州",
    "深圳",
    "杭州",
    "成都",
    "武汉",
    "南京",
    "西安",
    "苏州",
    "长沙",
    "重庆",
)

# Keywords that identify a line as an employer name: company, technology, group, bank and so on.
COMPANY_KEYWORDS = (
    "公司",
    "科技",
    "集团",
    "银行",
    "软件",
    "服务",
    "中心",
    "大学",
    "厂",
    "局",
)

# Skills that get a flag column, in column order.
SKILLS = (
    "Python",
    "SQL",
    "Excel",
    "Tableau",
    "PowerBI",
    "Spark",
    "Hadoop",
    "Machine Learning",
    "Java",
)

# Degree codes and their labels: any, associate, bachelor, master, doctorate.
DEGREE_LABELS = {0: "学历不限", 1: "大专", 2: "本科", 3: "硕士", 4: "博士"}
ANY_DEGREE = 0
STATED_DEGREES = (1, 2, 3, 4)

# School levels below the associate degree: junior and senior secondary, technical and vocational schools.
SCHOOL_LEVELS = ("初中", "高中", "中专", "中技", "职高", "技校")

# Job title keywords that are not skills: seniority prefixes, and role suffixes such as engineer.
SENIORITY_KEYWORDS = (
    "实习",
    "见习",
    "储备",
    "兼职",
    "初级",
    "初阶",
    "中级",
    "高级",
    "高阶",
    "资深",
    "主任",
    "首席",
)
ROLE_KEYWORDS = (
    "工程师",
    "分析师",
    "架构师",
    "科学家",
    "研究员",
    "专员",
    "专家",
    "顾问",
    "助理",
    "主管",
    "经理",
    "总监",
)

# Keywords for new graduates and students.
GRADUATE_KEYWORDS = ("应届", "在校")

# Placeholders: unknown city, other degree, no skills.
UNKNOWN_CITY = "未知"
OTHER_DEGREE = "其他"
NO_SKILLS = "无"

# The CSS class of a job card on a listing page.
CARD_CLASS = "job-card-wrapper"

# Minimum number of postings required to fit a model.
MIN_TRAINING_ROWS = 10


@dataclass(frozen=True)
class CleaningRules:
    """Keywords to match when cleaning a card, and the valid range for monthly pay in yuan.

    Both bounds are exclusive. Pay below the range is usually a day rate, and pay above it a recognition error.
    """

    cities: tuple[str, ...] = CITIES
    company_words: tuple[str, ...] = COMPANY_KEYWORDS
    skills: tuple[str, ...] = SKILLS
    pay_floor: float = 2000.0
    pay_ceiling: float = 50000.0

    def __post_init__(self) -> None:
        for field_name in ("cities", "company_words", "skills"):
            object.__setattr__(self, field_name, tuple(getattr(self, field_name)))


DEFAULT_RULES = CleaningRules()
