"""Names, titles and alphabets used to detect PII and generate surrogates."""

FEMALE, MALE = "female", "male"

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): """Aisha Alice Amelia Ananya Anna Barbara Camille Carmen Charlotte Claire Deepa Elena Elizabeth
        Emily Emma Fatima Greta Hannah Isabel Jane Jennifer Jessica Julia Kavya Laura Linda Lucía Margaret Maria María
        Marie Mary Meera Monika Neha Olivia Patricia Pooja Priya Sabine Sarah Sofia Sophie Sunita Susan""".split(),
    (
        "Latin",
        MALE,
    ): """Ahmed Amit Andreas Andrew Antonio Arjun Carlos Charles Daniel David Diego François George Henry
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas
        Paul Peter Pierre Rahul Rajesh Richard Robert Rohan Sanjay Stefan Suresh Thomas Vikram William""".split(),
    (
        "Cyrillic",
        FEMALE,
    ): """Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария
        Наталья Оксана Ольга Светлана Татьяна Юлия""".split(),
    (
        "Cyrillic",
        MALE,
    ): """Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил
        Николай Олег Павел Пётр Сергей Юрий""".split(),
    (
        "Greek",
        FEMALE,
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ιωάννα Μαρία Σοφία Χριστίνα".split(),
    (
        "Greek",
        MALE,
    ): "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}

# Regular expressions for honorifics, keyed by the gender they indicate.
TITLES = {
    FEMALE: r"Mrs\.?|Ms\.?|Miss|Smt\.?|Frau|Madame|Mme\.?|Señora|Sra\.|Госпожа|Κυρία",
    MALE: r"Mr\.?|Shri|Herrn?|Monsieur|Señor|Sr\.|Господин|Κύριος",
    None: r"Dr\.?|Prof\.",
}

# Surrogate family names combine these syllables with a suffix. FEMALE_FAMILY_NAME matches feminine suffixes.
SYLLABLES = {
    "Latin": "bal ber cal dar del fen gar hal kel lan lin mar mor nel par ren ros sal tal ver wen wil".split(),
    "Cyrillic": "бал бер вол гор дал зор кал кор лан мал мир нов пол ром сав сол тар фед".split(),
    "Greek": "βαλ γαλ δαμ ζερ καλ καρ λαμ μαρ μελ νικ παν ραλ σαρ σταμ τερ φιλ".split(),
}
FAMILY_ENDINGS = {
    ("Latin", FEMALE): "son",
    ("Latin", MALE): "son",
    ("Cyrillic", FEMALE): "ова",
    ("Cyrillic", MALE): "ов",
    ("Greek", FEMALE): "άκη",
    ("Greek", MALE): "άκης",
}
FEMALE_FAMILY_NAME = "[аяηαυύήά]$"

# Replacement characters for each regex character class. The first matching class takes precedence.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": "bcdfghjklmnpqrstvwxz",
}
