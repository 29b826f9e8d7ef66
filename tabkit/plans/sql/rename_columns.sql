-- The survey columns under the form's names.
SELECT response_id, name AS nombre, age AS edad, sex AS sexo, clinic AS policlinico,
       contact AS contacto_con_positivo, heart_failure AS insuficiencia_cardiaca, hypertension AS hipertension,
       coronary AS enfermedad_coronaria, cancer AS cancer, diabetes AS diabetes, hiv AS vih, fever AS fiebre,
       sore_throat AS dolor_de_garganta, headache AS dolor_de_cabeza, cough AS tos, short_breath AS falta_de_aire,
       diarrhea AS diarrea, travelled AS han_viajado
FROM screening_responses
