"""English, German, French and Spanish lexicon for distinguishing PII from false positives.

The tagger maps each listed word to its class, so what it learns from one word generalises to the
whole class. Classes are features, not rules: their effect in each context is learned.
"""

_WORDS = {
    "title": """mr mrs ms miss mx dr prof professor doctor judge senator captain nurse officer rev
        herr herrn frau monsieur madame mme mlle señor señora señorita sr sra srta doña""",
    "role": """name surname firstname lastname author patient attn contact cardholder applicant
        employee owner holder manager physician witness tenant signature recipient beneficiary
        vorname nachname ansprechpartner nom prénom auteur nombre apellido autor paciente""",
    "header": "from to cc",
    "greeting": """dear hi hello hey liebe lieber hallo cher chère bonjour estimado estimada hola
        querido querida""",
    "closing": """regards sincerely cheers thanks truly faithfully wishes grüße grüßen cordialement
        atentamente saludos""",
    "addressee": """customer customers client user users member members sir sirs madam team all
        everyone colleague colleagues friend friends reader readers guest student students parents
        world there valued hiring support folks kunde kundin kollegen cliente amigos amis""",
    "copula": "is was ist lautet est es",
    "naming": "named heiße heißt appelle llamo llama",
    "authorship": "signed written approved reviewed prepared submitted reported posted edited",
    "by": "by",
    "speech": "said says wrote told asked replied explained sagte schrieb dit dijo",
    "particle": "van von de der del den la le da di bin al",
    "function": """the a an of and or but in on at for with as it this that these be are has have
        not we you i he she they his her my your our their then when while if after before please
        yesterday today also so das die und ein eine mit ich wir sie les des du et un une nous je
        el los las y en con que se para por""",
    "calendar": """monday tuesday wednesday thursday friday saturday sunday january february march
        april may june july august september october november december""",
    "place": """inc ltd llc gmbh corp company group bank street st avenue road square park bridge
        university college school hospital foundation institute museum library airport center
        centre department office council committee city county island river award prize san santa
        saint straße platz rue calle""",
    "secret": """password passwd pwd passphrase passcode secret token apikey secretkey accesskey
        privatekey credential credentials pgpassword passwort kennwort passe contraseña""",
    "key": "key pass auth pin clave clé schlüssel",
    "key_owner": "api access private license encryption signing session master",
    "scheme": "bearer basic",
    "protocol": "postgres postgresql mysql mongodb redis amqp ftp sftp ssh smtp http https",
    "key_prefix": "sk pk rk ghp gho ghs xoxb xoxp glpat whsec hf",
    "placeholder": """none null nil true false required optional string str undefined empty missing
        invalid incorrect expired os self env config process get input value""",
    "account": """ssn iban account acct passport mrn routing security insurance tax kontonummer
        konto compte passeport cuenta pasaporte dni nif nie""",
    "number": "number no nr num id nummer numéro número",
    "given_name": """james john robert michael david william richard joseph thomas charles
        christopher daniel matthew anthony steven stephen paul andrew joshua kenneth kevin brian
        george timothy edward jason jeffrey ryan jacob nicholas eric jonathan samuel benjamin
        patrick alexander henry peter adam nathan oliver liam noah ethan tom mike chris alex mary
        patricia jennifer linda elizabeth barbara susan jessica sarah sara karen lisa nancy
        margaret sandra ashley emily michelle carol amanda melissa deborah stephanie rebecca laura
        amy angela anna anne emma nicole helen katherine catherine christine rachel jane julia
        julie olivia alice hannah megan kate sophia chloe hans jürgen klaus stefan andreas markus
        wolfgang lukas jonas matthias tobias sabine petra monika ursula katrin birgit lena jean
        pierre michel philippe françois jacques nicolas laurent antoine julien louis marie
        nathalie isabelle sophie camille claire céline josé juan carlos luis miguel javier antonio
        manuel francisco pedro pablo diego jorge alejandro maría maria carmen ana isabel lucía
        elena sofía marta marco giovanni luca giulia ivan dmitri sergei olga natalia piotr
        mohammed muhammad ahmed ali omar hassan ibrahim fatima aisha priya rahul amit raj anjali
        wei mei hiroshi kenji yuki kwame amina""",
}

WORD_CLASSES = {name: tuple(words.split()) for name, words in _WORDS.items()}
