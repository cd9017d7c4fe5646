"""Common personal names, honorifics and street terms, used to detect and replace personal data."""

from __future__ import annotations

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"
LATIN, CYRILLIC, HAN = "latin", "cyrillic", "han"

GIVEN_NAMES = {
    (
        LATIN,
        FEMALE,
    ): """
        Alice Amanda Amélie Ana Angela Anna Barbara Beatriz Camille Carmen Caroline Catherine Charlotte Chloé Claire
        Claudia Elena Elizabeth Emily Emma Fatima Gabriela Hannah Helen Ingrid Isabel Isabelle Jane Jennifer Jessica
        Julia Julie Karen Katrin Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Monika Nancy Nathalie
        Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        LATIN,
        MALE,
    ): """
        Ahmed Alejandro Andreas Andrew Anthony Antoine Antonio Benjamin Bob Brian Carlos Charles Christopher Daniel
        David Diego Edward Felix François George Hans Henry Jacques James Javier John Jorge José Joseph Juan Jürgen
        Kevin Klaus Louis Luis Lukas Manuel Matthew Michael Michel Miguel Nicolas Oliver Pablo Patrick Paul Pedro Peter
        Philippe Pierre Raj Richard Robert Samuel Stefan Steven Thomas Timothy William Wolfgang
    """.split(),
    (
        CYRILLIC,
        FEMALE,
    ): """
        Александра Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина
        Мария Наталья Ольга Светлана Татьяна Юлия
    """.split(),
    (
        CYRILLIC,
        MALE,
    ): """
        Александр Алексей Андрей Антон Борис Василий Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай
        Олег Павел Пётр Сергей Юрий
    """.split(),
    (HAN, FEMALE): list("芳娜敏静丽艳娟霞燕玲婷雪慧莉萍红梅琳倩秀英兰"),
    (HAN, MALE): list("伟强磊军勇杰涛明超刚辉鹏斌浩凯健俊峰龙亮建国"),
}

# Suffixes that usually indicate the gender of an unlisted given name.
GENDERED_SUFFIXES = {
    FEMALE: (
        "a",
        "elle",
        "ette",
        "ine",
        "enne",
        "anne",
        "ique",
        "beth",
        "lyn",
        "а",
        "я",
    ),
    MALE: ("o", "us", "ert", "ard", "old", "ik", "av", "ir", "ur", *"бвгдйклмнпрст"),
}

# Cyrillic family names are in their male form; the female form adds an "а".
FAMILY_NAMES = {
    LATIN: """
        Adams Allen Baker Bauer Becker Bernard Brown Campbell Carter Clark Davis Díaz Dubois Durand Evans Fernández
        Fischer Fournier García Girard Gómez González Harris Hoffmann Jackson Johnson Jones Klein Koch Lambert Laurent
        Lefebvre Leroy Lewis López Martínez Meyer Miller Mitchell Moore Moreau Moreno Müller Nelson Pérez Petit Richter
        Robinson Rodríguez Romero Roux Ruiz Sánchez Schmidt Schneider Smith Taylor Torres Wagner Walker Weber Wilson
    """.split(),
    CYRILLIC: """
        Алексеев Васильев Волков Егоров Зайцев Иванов Козлов Кузнецов Лебедев Макаров Михайлов Морозов Никитин Новиков
        Орлов Павлов Петров Попов Семёнов Смирнов Соколов Степанов Фёдоров
    """.split(),
    HAN: list(
        "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡余杜"
    ),
}

# Syllables used to generate synthetic names once the lists are exhausted.
SYLLABLES = {
    LATIN: "al bel bran cor dal el fen gar hal jor kel lor mar nor or per ros sel tor val".split(),
    CYRILLIC: "ал бел вер гор дан ел зар ил кор лад мир нов ол пол рад сав тим фед юр яр".split(),
}
# Suffixes for synthetic names, keyed by script and gender. Family names use ``UNKNOWN``.
NAME_SUFFIXES = {
    (LATIN, FEMALE): ("ia", "ina", "ette"),
    (LATIN, MALE): ("io", "an", "ert"),
    (LATIN, UNKNOWN): ("son", "mann", "ez", "ier"),
    (CYRILLIC, FEMALE): ("ина", "ия"),
    (CYRILLIC, MALE): ("ан", "ий"),
    (CYRILLIC, UNKNOWN): ("ов", "ин"),
}

# Honorifics that precede a name, and Chinese honorifics, which follow it.
TITLES = {
    "Mr": MALE,
    "Mrs": FEMALE,
    "Ms": FEMALE,
    "Miss": FEMALE,
    "Dr": UNKNOWN,
    "Prof": UNKNOWN,
    "Herr": MALE,
    "Frau": FEMALE,
    "Monsieur": MALE,
    "Madame": FEMALE,
    "Mme": FEMALE,
    "Señor": MALE,
    "Señora": FEMALE,
    "Sr": MALE,
    "Sra": FEMALE,
    "господин": MALE,
    "госпожа": FEMALE,
}
HAN_TITLES = {"先生": MALE, "女士": FEMALE, "小姐": FEMALE}
# Labels that precede a name in Chinese text.
HAN_LABELS = ("联系人", "姓名", "负责人")
# Context phrases that precede a person's name (given name first), and those that precede a date of birth.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)
BIRTH_LABELS = (
    "born",
    "born on",
    "date of birth",
    "birth date",
    "dob",
    "geboren am",
    "geburtsdatum",
    "né le",
    "née le",
    "date de naissance",
    "nacido el",
    "nacida el",
    "fecha de nacimiento",
    "дата рождения",
    "出生日期",
    "生于",
    "生日",
)

# Street types, grouped by position in the address: "12 Baker Street", "12 rue Hugo", "Calle Mayor 12",
# "Hauptstraße 12" and "中山路12号".
TRAILING_STREET_TYPES = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Rd",
    "Ave",
    "Blvd",
)
STREET_TYPES_AFTER_NUMBER = ("rue", "avenue", "boulevard", "allée", "impasse", "quai")
LEADING_STREET_TYPES = ("calle", "avenida", "paseo", "улица", "ул", "проспект")
STREET_SUFFIXES = ("straße", "strasse", "gasse", "allee")
HAN_STREET_TYPES = ("大道", "大街", "路", "街", "巷")
# Particles that precede a street name, and words that mark a house number.
STREET_PARTICLES = ("de", "des", "du", "del", "la", "las", "los")
HOUSE_NUMBER_MARKERS = ("дом", "д", "号")
