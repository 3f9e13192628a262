"""Common personal names by script and gender, used to detect names and generate surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name lists for one writing system. Lists are lowercase and whitespace-separated."""

    vowels: str
    consonants: str
    female: str
    male: str
    surname_stems: str
    # Suffixes that indicate a surname's gender or origin. A surrogate preserves the first matching suffix.
    surname_endings: str = ""
    # A script defines either suffixes that indicate a given name's gender, or a list of unisex names.
    female_endings: str = ""
    unisex: str = ""

    def names_like(self, given_name: str) -> str:
        """Return surrogate candidates for a given name whose gender is not known from the name lists or context."""
        return self.unisex or (
            self.female
            if given_name.endswith(tuple(self.female_endings.split()))
            else self.male
        )


SCRIPTS = {
    "LATIN": Script(
        vowels="aeiou",
        consonants="bcdfghjklmnprstvz",
        female="""
            alice amanda ana anna barbara camille carmen carol catherine charlotte claire claudia elena elizabeth
            emily emma fatima gabriele hannah helen ingrid isabel isabelle jane jennifer jessica julia julie karen
            katharina laura linda lisa lucía margaret maria maría marie marta mary monika nancy nathalie nicole olivia
            patricia petra priya rachel rebecca sabine sandra sarah sofía sophie susan sylvie teresa ursula
        """,
        male="""
            ahmed alejandro andreas andrew anthony antonio bob brian carlos charles christopher daniel david diego
            edward francisco françois george hans henry jacques james javier jean john jorge josé joseph juan jürgen
            kevin klaus luis manuel matthew michael michel miguel mohammed nicolas pablo paul pedro peter philippe
            pierre rahul richard robert stefan steven thomas william wolfgang
        """,
        surname_stems="""
            adams allen alvarez anderson bauer becker bernard bonnet campbell carter clark davis diaz dubois dupont
            durand evans fernandez fischer fournier garcia girard gomez harris hoffmann jackson johnson jones koch
            lambert laurent lefebvre lewis lopez martinez meyer miller moore moreau moreno navarro nelson parker perez
            richter roberts robinson romero rousseau ruiz sanchez schmidt schneider schulz smith taylor thompson torres
            wagner walker weber wilson wright
        """,
        unisex="alex ariel avery casey charlie dominique jamie jordan kim morgan noa quinn riley robin sam sasha toni",
    ),
    "CYRILLIC": Script(
        vowels="аеиоу",
        consonants="бвгдзклмнпрст",
        female="анастасия анна дарья екатерина елена ирина людмила марина мария наталья ольга светлана татьяна юлия",
        male="александр алексей андрей борис виктор владимир дмитрий иван игорь максим михаил николай павел сергей",
        surname_stems="белк волк голуб зуб иван карп козл комар крыл мороз новик орл петр поп сидор смирн сокол",
        surname_endings="ская ский ова ева ина енко ов ев ин ич ук",
        female_endings="а я",
    ),
    "GREEK": Script(
        vowels="αεηιο",
        consonants="βγδκλμνπρτφχ",
        female="αικατερίνη άννα βασιλική γεωργία δήμητρα ειρήνη ελένη ιωάννα μαρία σοφία",
        male="αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος",
        surname_stems="αλεξ αντων βασιλ γεωργ δημητρ καραλ μακρ νικολ παπαδ πετρ σταυρ",
        surname_endings="όπουλος οπούλου ίδης ίδου άκης άκη ίου ου ος ης ας",
        female_endings="α ά η ή ω ώ",
    ),
}

# Honorifics, grouped by gender. The trailing full stop of an abbreviation is optional.
FEMALE_TITLES = "Mrs. Ms. Miss Frau Madame Mme. Señora Sra. Госпожа Κυρία".split()
MALE_TITLES = "Mr. Herr Herrn Monsieur Señor Sr. Господин Κύριος".split()
NEUTRAL_TITLES = "Dr. Prof. Mx.".split()

# Lowercase phrases that introduce a person, keyed by the kind of given name that follows.
INTRODUCTIONS = {
    "female_name": ("her name is", "её зовут"),
    "male_name": ("his name is", "его зовут"),
    "given_name": (
        "my name is",
        "mein name ist",
        "ich heiße",
        "je m'appelle",
        "me llamo",
        "меня зовут",
        "ονομάζομαι",
    ),
}
