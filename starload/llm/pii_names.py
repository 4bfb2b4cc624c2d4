"""Person name gazetteers used as features by the span model, which also detects names from context."""

GIVEN_NAMES = """
    aaron abdul adam adrian ahmed aisha akira alan albert alberto alejandro alex alexander alexandre ali alice amanda
    amina amir amit amy ana andrea andreas andrew angela anita ann anna anne anthony antoine antonio arjun arthur ashley
    barbara benjamin betty bob brian bruno camille carlos carmen carol caroline catherine charles charlotte chen chloe
    chris christine christopher claire claudia cynthia daniel david deborah dennis diana diego dmitri donald donna
    dorothy eduardo edward elena elizabeth emily emma eric erika eva fatima felix fernando francesca francisco françois
    gabriel gary george giovanni giulia giuseppe gregory hannah hans harry hassan helen henri henry hiroshi hugo ibrahim
    igor ingrid irina isabel isabelle ivan jacob jacques james jane janet jason javier jean jeffrey jennifer jessica
    joan johann john jonathan jorge jose joseph joshua josé joão juan julia julie jürgen karen karl kate katherine kenji
    kenneth kevin kimberly klaus kofi kwame lars laura lena linda lisa louis luca lucas lucia lucy luis lukas manuel
    marco margaret maria marie mario marta martha martin mary maría matthew mehmet mei melissa michael michel michelle
    miguel mohamed mohammed monica muhammad mustafa nancy natalia nathalie nicholas nicolas nicole nina noah olga oliver
    olivia omar pablo patricia patrick paul paula pedro peter petra philippe pierre priya rachel rafael rahul raj ravi
    rebecca ricardo richard robert roberto ronald ruth ryan sabine samuel sandra sara sarah scott sergei sharon simon
    sofia sophie stefan stephanie stephen steven susan sven teresa thomas timothy tom ursula victor vincent vladimir
    walter wei william wolfgang yuki yusuf zainab zoe
""".split()

# Lower-case name particles, as in "Ludwig van Beethoven".
PARTICLES = "al bin da de del der di du la le van von".split()
