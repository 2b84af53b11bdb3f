"""Vocabularies for clinical text, as data. Operators take them as parameters."""


def any_of(terms: str) -> str:
    """One whole-word pattern for comma-separated terms; the longest fitting term matches, over any white space."""
    words = sorted((t.strip() for t in terms.split(",")), key=len, reverse=True)
    return r"\b(?:" + "|".join(w.replace(" ", r"\s+") for w in words) + r")\b"


# Conditions by ICD-10 chapter.
CONDITIONS = {
    "infections": "sepsis, septic shock, urinary tract infection, cellulitis, tuberculosis, influenza, COVID-19, bacteremia",
    "neoplasms": "breast cancer, lung cancer, colon cancer, prostate cancer, cancer, lymphoma, leukemia, melanoma, metastasis",
    "blood": "anemia, thrombocytopenia, neutropenia, coagulopathy, deep vein thrombosis",
    "endocrine": "diabetes, diabetes mellitus, type 1 diabetes, type 2 diabetes, type 1 diabetes mellitus, "
                 "type 2 diabetes mellitus, hyperglycemia, hypoglycemia, hyperlipidemia, hypothyroidism, hyperthyroidism, "
                 "obesity, hyponatremia, hyperkalemia",
    "mental": "depression, major depressive disorder, anxiety, bipolar disorder, schizophrenia, dementia, delirium",
    "nervous": "stroke, seizure, epilepsy, migraine, neuropathy, parkinson disease, multiple sclerosis",
    "circulatory": "hypertension, hypertensive urgency, heart failure, congestive heart failure, coronary artery disease, "
                   "acute coronary syndrome, myocardial infarction, atrial fibrillation, pulmonary embolism, angina",
    "respiratory": "pneumonia, community acquired pneumonia, COPD, COPD exacerbation, asthma, bronchitis, "
                   "respiratory failure, pleural effusion",
    "digestive": "gastroesophageal reflux disease, GERD, appendicitis, pancreatitis, cirrhosis, gastritis, bowel obstruction",
    "musculoskeletal": "osteoarthritis, rheumatoid arthritis, osteoporosis, gout, low back pain",
    "genitourinary": "chronic kidney disease, CKD, acute kidney injury, kidney stones, hematuria",
    "injuries": "hip fracture, fracture, concussion, laceration, burn",
}

# Drugs by ATC main group, under their international nonproprietary names.
DRUGS = {
    "A alimentary": "omeprazole, pantoprazole, famotidine, ondansetron, metformin, glipizide, empagliflozin, sitagliptin, "
                    "semaglutide, insulin, insulin glargine, insulin lispro, insulin aspart",
    "B blood": "warfarin, heparin, enoxaparin, apixaban, rivaroxaban, dabigatran, clopidogrel, aspirin",
    "C cardiovascular": "digoxin, amiodarone, nitroglycerin, hydrochlorothiazide, furosemide, spironolactone, metoprolol, "
                        "carvedilol, amlodipine, diltiazem, lisinopril, losartan, valsartan, atorvastatin, rosuvastatin",
    "H hormones": "prednisone, methylprednisolone, dexamethasone, hydrocortisone, levothyroxine, methimazole",
    "J antiinfectives": "ceftriaxone, cefazolin, azithromycin, amoxicillin, vancomycin, piperacillin, meropenem, "
                        "levofloxacin, doxycycline, oseltamivir, remdesivir, penicillin",
    "M musculoskeletal": "ibuprofen, naproxen, ketorolac, allopurinol, colchicine, alendronate",
    "N nervous": "acetaminophen, morphine, oxycodone, fentanyl, gabapentin, levetiracetam, haloperidol, quetiapine, "
                 "lorazepam, sertraline, escitalopram, mirtazapine, donepezil",
    "R respiratory": "albuterol, ipratropium, tiotropium, budesonide, fluticasone, montelukast, cetirizine",
}

# Tests by where they are done.
TESTS = {
    "chemistry": "glucose, creatinine, sodium, potassium, bicarbonate, calcium, magnesium, lactate, bilirubin, albumin, "
                 "hemoglobin A1c, HbA1c, TSH, lipase",
    "hematology": "hemoglobin, hematocrit, WBC, platelets, platelet count, INR, D-dimer",
    "cardiac markers": "troponin, troponins, BNP, NT-proBNP",
    "microbiology": "blood culture, blood cultures, urine culture, sputum culture, urinalysis",
    "imaging": "chest x-ray, x-ray, CT, MRI, ultrasound, echocardiogram, mammogram",
    "bedside": "ECG, EKG, telemetry, spirometry, pulse oximetry",
}

# Severity: the grades of adverse events, and the course of an illness.
SEVERITY = {
    "grade": "mild, moderate, severe, life-threatening, fatal",
    "course": "acute, chronic, acute on chronic, stable, unstable, improving, worsening, resolved, uncontrolled, "
              "poorly controlled",
}

ENTITY_LEXICON = [(category, any_of(terms))
                  for category, groups in [("condition", CONDITIONS), ("drug", DRUGS), ("test", TESTS), ("severity", SEVERITY)]
                  for terms in groups.values()]

# Negation cues, matched as whole words.
NEGATION_CUES = ["no", "not", "denies", "denied", "without", "negative for", "rules out", "ruled out",
                 "no evidence of", "absence of"]

# Lifestyle flags: whole-word alternatives per flag.
LIFESTYLE_PATTERNS = {
    "smoking": r"smok(?:er|es|ing|ed)?|cigarettes?|tobacco|pack-years?",
    "alcohol": r"alcohol|drinks|etoh",
    "drugs": r"illicit|cocaine|heroin|opioid use",
    "family_history": r"family history|father with|mother with|sibling with",
    "obesity": r"obese|obesity|BMI over 30",
    "inactivity": r"sedentary|inactive",
    "poor_diet": r"poor diet|high in salt|high-fat diet",
    "non_compliance": r"non-compliant|poor adherence|missed doses",
}

# Frequent ICD-10-CM codes of hospital stays: (code, title, ways to write the diagnosis).
DIAGNOSES = [
    ("I10", "Essential hypertension", "hypertension, high blood pressure, hypertensive urgency"),
    ("E11.9", "Type 2 diabetes without complications", "diabetes, type 2 diabetes, T2DM"),
    ("E11.65", "Type 2 diabetes with hyperglycemia", "hyperglycemia, poorly controlled diabetes, uncontrolled diabetes"),
    ("I25.10", "Coronary artery disease", "coronary artery disease, CAD, ischemic heart disease"),
    ("E78.5", "Hyperlipidemia", "hyperlipidemia, dyslipidemia, hypercholesterolemia"),
    ("J45.909", "Asthma", "asthma, asthma exacerbation, reactive airway disease"),
    ("I50.9", "Heart failure", "heart failure, congestive heart failure, cardiomyopathy"),
    ("I50.22", "Chronic systolic heart failure", "systolic heart failure, HFrEF, reduced ejection fraction"),
    ("F32.9", "Major depressive disorder", "depression, major depressive disorder, depressive episode"),
    ("F41.1", "Generalized anxiety disorder", "anxiety, generalized anxiety disorder, anxiety disorder"),
    ("K21.9", "Gastroesophageal reflux", "GERD, gastroesophageal reflux, reflux disease"),
    ("R07.9", "Chest pain", "chest pain, chest tightness, chest discomfort"),
    ("E66.9", "Obesity", "obesity, obese, morbid obesity"),
    ("M54.5", "Low back pain", "low back pain, lumbago, lumbar pain"),
    ("N39.0", "Urinary tract infection", "urinary tract infection, UTI, cystitis"),
    ("J18.9", "Pneumonia", "pneumonia, community acquired pneumonia, bronchopneumonia"),
    ("J44.1", "COPD with exacerbation", "COPD exacerbation, COPD, exacerbation of COPD"),
    ("J96.01", "Acute respiratory failure with hypoxia", "respiratory failure, hypoxic respiratory failure, hypoxemia"),
    ("N18.3", "Chronic kidney disease, stage 3", "chronic kidney disease stage 3, CKD stage 3, CKD 3"),
    ("N18.4", "Chronic kidney disease, stage 4", "chronic kidney disease stage 4, CKD stage 4, CKD 4"),
    ("Z99.2", "Dependence on renal dialysis", "dialysis, hemodialysis, peritoneal dialysis"),
    ("A41.9", "Sepsis", "sepsis, septic shock, urosepsis"),
    ("I48.91", "Atrial fibrillation", "atrial fibrillation, rapid ventricular response, AFib"),
    ("I21.4", "Myocardial infarction without ST elevation", "myocardial infarction, NSTEMI, non-ST elevation"),
    ("I63.9", "Cerebral infarction", "stroke, ischemic stroke, cerebral infarction"),
    ("C34.90", "Lung cancer", "lung cancer, lung carcinoma, bronchogenic carcinoma"),
    ("D64.9", "Anemia", "anemia, low hemoglobin, anemic"),
    ("M17.11", "Osteoarthritis of the knee", "knee osteoarthritis, osteoarthritis of the knee, gonarthrosis"),
    ("S72.001A", "Fracture of the neck of the femur", "hip fracture, femoral neck fracture, broken hip"),
    ("K35.80", "Acute appendicitis", "appendicitis, acute appendicitis, inflamed appendix"),
    ("U07.1", "COVID-19", "COVID-19, COVID pneumonia, SARS-CoV-2"),
]
NAMED = 0.3  # share of its wordings from which a diagnosis is suggested: one of three is enough
ICD_CODEBOOK = [(code, title, terms.split(", "), NAMED) for code, title, terms in DIAGNOSES]

# Note sections: (name, heading alternatives, colon required).
SECTION_HEADINGS = [
    ("chief_complaint", ["CHIEF COMPLAINT", "CC"], True),
    ("hpi", ["HISTORY OF PRESENT ILLNESS", "HPI"], True),
    ("past_medical", ["PAST MEDICAL HISTORY", "PMH", "MEDICAL HISTORY"], True),
    ("medications", ["CURRENT MEDICATIONS", "CURRENT MEDICATION", "MEDICATIONS", "MEDICATION"], True),
    ("allergies", ["ALLERGIES", "ALLERGY"], True),
    ("physical_exam", ["PHYSICAL EXAMINATION", "PHYSICAL EXAM", "EXAM"], True),
    ("vital_signs", ["VITAL SIGNS", "VITAL SIGN", "VITALS", "VITAL"], True),
    ("assessment", ["ASSESSMENT", "IMPRESSION", "DIAGNOSIS"], False),
    ("plan", ["PLAN", "RECOMMENDATIONS", "RECOMMENDATION"], False),
    ("labs", ["LAB RESULTS", "LAB RESULT", "LABORATORY", "LABS", "LAB"], True),
    ("imaging", ["IMAGING", "RADIOLOGY"], True),
    ("discharge", ["DISCHARGE", "DISPOSITION"], True),
]

# Risk factors after the ICD-10-CM codes that record them: (factor, wordings, weight, veto pattern or None).
# Own behaviour weighs 0.8, living conditions and the body 0.6, and the family's illnesses 0.4.
RELATIVE = r"\b(?:mother|father|parent|brother|sister|sibling|family history)\b[^.;\n]{0,40}?\b"
RISK_RULES = [
    # Z72.0, Z87.891: tobacco
    ("smoking_current", any_of("smokes, current smoker, daily smoker, smoking daily, tobacco dependence"), 0.8,
     any_of("never smokes, no longer smokes, former smoker, ex-smoker")),
    ("smoking_former", any_of("former smoker, ex-smoker, previous smoker, quit smoking, stopped smoking"), 0.6, None),
    # other substances
    ("alcohol_use", any_of("alcohol use, drinks alcohol, drinks daily, alcohol dependence, alcohol abuse, binge drinking"),
     0.8, None),
    ("drug_use", any_of("illicit drug use, illicit drugs, intravenous drug use, cocaine, heroin, methamphetamine, "
                        "opioid use disorder"), 0.8, None),
    # Z91.14, Z91.81, Z72.3: adherence, falls, inactivity
    ("noncompliant", any_of("poor adherence, missed doses, non-adherent, nonadherence, non-compliant, noncompliance"), 0.8, None),
    ("fall_risk", any_of("fall at home, fell at home, recurrent falls, risk of falling, fall risk, unsteady gait"), 0.6, None),
    ("inactivity", any_of("sedentary, sedentary lifestyle, physically inactive, lack of exercise"), 0.8, None),
    # Z59, Z60: living conditions
    ("homelessness", any_of("homeless, homelessness, unhoused, lives in a shelter, no fixed address"), 0.6, None),
    ("food_insecurity", any_of("food insecurity, food insecure, skips meals to save money, relies on a food bank"), 0.6, None),
    ("transport_barrier", any_of("lack of transportation, lacks transportation, unable to get to appointments"), 0.6, None),
    ("living_alone", any_of("lives alone, living alone, lives by himself, lives by herself"), 0.6, None),
    # Z74.0, E66: the body
    ("reduced_mobility", any_of("bedridden, wheelchair, uses a walker, needs help with walking"), 0.6, None),
    ("obesity", any_of("obesity, obese"), 0.6, None),
    # Z80 to Z83: family
    ("family_cancer", RELATIVE + r"(?:cancer|leukemia|lymphoma|melanoma)\b", 0.4, None),
    ("family_heart_disease", RELATIVE + r"(?:coronary artery disease|heart disease|heart failure|heart attack)\b", 0.4, None),
    ("family_diabetes", RELATIVE + r"diabetes\b", 0.4, None),
]

# Words of a sentence that states a finding or a decision.
FINDING_CUES = ["shows", "showed", "reveals", "positive", "new", "acute", "exacerbation", "secondary to", "due to",
                "start", "titrate", "consult", "admit", "transfer"]

# Emergencies that the note digest points out, by how soon they need care: minutes 1.0, hours 0.8, a day 0.6.
RISK_TERMS = [("cardiac arrest", 1.0), ("septic shock", 1.0), ("respiratory failure", 1.0), ("sepsis", 0.8), ("stroke", 0.8),
              ("myocardial infarction", 0.8), ("pulmonary embolism", 0.8), ("acute coronary syndrome", 0.8),
              ("acute kidney injury", 0.6), ("rapid ventricular response", 0.6), ("hypertensive urgency", 0.6),
              ("confusion", 0.6)]
